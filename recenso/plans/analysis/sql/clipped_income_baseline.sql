-- uses: sector_profile
WITH RECURSIVE passes AS (
    SELECT cd_municipio, count(*) AS qtd_setores, 0 AS pass, list(renda_media_responsavel) AS kept
    FROM sector_profile
    WHERE renda_media_responsavel > 0
    GROUP BY cd_municipio
    UNION ALL
    SELECT cd_municipio, qtd_setores, pass + 1, list_filter(kept, lambda x: abs(x - mean) <= 3 * deviation) AS inside
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE deviation > 0 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > 3 * deviation
)
SELECT
    cd_municipio, qtd_setores, len(kept) AS kept_sectors, pass AS rounds,
    list_avg(kept) AS mean_income, list_stddev_samp(kept) AS stddev_income
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY cd_municipio)
