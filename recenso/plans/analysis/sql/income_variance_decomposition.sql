-- Incomes are measured from a unit's smallest, so that a lone one is exactly its own mean.
-- uses: sector_profile
WITH taken AS (
    SELECT
        cd_municipio, id_bairro, responsaveis_domicilio AS w, renda_media_responsavel AS m,
        variancia_renda_responsavel AS v,
        min(m) OVER (PARTITION BY cd_municipio, id_bairro) AS local_floor,
        min(m) OVER (PARTITION BY cd_municipio) AS overall_floor
    FROM sector_profile
    WHERE w > 0 AND m > 0 AND v >= 0
), centred AS (
    SELECT
        *,
        local_floor + sum(w * (m - local_floor)) OVER neighbourhood / sum(w) OVER neighbourhood AS local_mean,
        overall_floor + sum(w * (m - overall_floor)) OVER municipality / sum(w) OVER municipality AS overall_mean
    FROM taken
    WINDOW neighbourhood AS (PARTITION BY cd_municipio, id_bairro), municipality AS (PARTITION BY cd_municipio)
)
SELECT
    cd_municipio,
    count(*) AS qtd_setores,
    weighted_avg(m, w) AS renda_media,
    weighted_avg(v, w) AS within_sectors,
    weighted_avg((m - local_mean) ** 2, w) AS between_sectors,
    weighted_avg((local_mean - overall_mean) ** 2, w) AS between_neighbourhoods,
    within_sectors + between_sectors + between_neighbourhoods AS total_variance
FROM centred
GROUP BY cd_municipio
