-- uses: sector_profile
WITH taken AS (
    SELECT cd_municipio, renda_media_responsavel AS x, esgoto_rede_geral / domicilios_pp_ocupados AS y
    FROM sector_profile
    WHERE domicilios_pp_ocupados > 0 AND responsaveis_domicilio > 0 AND x > 0 AND y IS NOT NULL
), ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY cd_municipio ORDER BY x)
            + (count(*) OVER (PARTITION BY cd_municipio, x) - 1) / 2 AS rx,
        rank() OVER (PARTITION BY cd_municipio ORDER BY y)
            + (count(*) OVER (PARTITION BY cd_municipio, y) - 1) / 2 AS ry
    FROM taken
)
SELECT cd_municipio, qtd_setores, if(defined, plain, NULL) AS pearson, if(defined, of_ranks, NULL) AS spearman
FROM (
    SELECT
        cd_municipio, count(*) AS qtd_setores, corr(x, y) AS plain, corr(rx, ry) AS of_ranks,
        count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS defined
    FROM ranked
    GROUP BY cd_municipio
)
