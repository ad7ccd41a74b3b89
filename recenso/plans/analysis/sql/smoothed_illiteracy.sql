-- uses: sector_profile
WITH taken AS (
    SELECT
        cd_setor, cd_municipio, alf_15mais_nao_sabe_ler AS illiterate, alf_15mais_sabe_ler + illiterate AS people,
        illiterate / people AS crude_rate,
        sum(illiterate) OVER municipality / sum(people) OVER municipality AS municipal_rate
    FROM sector_profile
    WHERE alf_15mais_sabe_ler >= 0 AND illiterate >= 0 AND people > 0
    WINDOW municipality AS (PARTITION BY cd_municipio)
), priors AS (
    SELECT
        cd_municipio,
        weighted_avg((crude_rate - municipal_rate) ** 2, people) - any_value(municipal_rate) / avg(people) AS variance
    FROM taken
    GROUP BY cd_municipio
)
SELECT
    cd_setor, cd_municipio, crude_rate, municipal_rate,
    if(variance > 0, variance / (variance + municipal_rate / people), 0) AS own_weight,
    own_weight * crude_rate + (1 - own_weight) * municipal_rate AS smoothed_rate
FROM taken JOIN priors USING (cd_municipio)
