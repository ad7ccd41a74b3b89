-- uses: sector_profile
WITH taken AS (
    SELECT
        cd_municipio, domicilios_pp_ocupados AS homes, esgoto_rede_geral AS served, homes - served AS unserved,
        served / nullif(sum(served) OVER (PARTITION BY cd_municipio), 0) AS of_served,
        unserved / nullif(sum(unserved) OVER (PARTITION BY cd_municipio), 0) AS of_unserved
    FROM sector_profile
    WHERE homes > 0 AND served >= 0 AND unserved >= 0
)
SELECT
    cd_municipio, count(*) AS qtd_setores, sum(unserved) / sum(homes) AS unserved_share,
    sum(abs(of_served - of_unserved)) / 2 AS dissimilarity
FROM taken
GROUP BY cd_municipio
