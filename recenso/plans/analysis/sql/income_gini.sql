-- Each step between two consecutive incomes is crossed by all pairs with one sector on either side of it.
-- uses: sector_profile
WITH in_units AS (
    SELECT
        unnest(['municipio', 'uf', 'pais']) AS level, unnest([cd_municipio, cd_uf, NULL]) AS code,
        cd_setor, responsaveis_domicilio AS w, renda_media_responsavel AS x
    FROM sector_profile
    WHERE w > 0 AND x > 0
), steps AS (
    SELECT
        *,
        lead(x) OVER rising - x AS step,
        sum(w) OVER (rising ROWS UNBOUNDED PRECEDING) AS below,
        sum(w) OVER (rising ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS above
    FROM in_units
    WINDOW rising AS (PARTITION BY level, code ORDER BY x, cd_setor)
)
SELECT
    level, code, count(*) AS qtd_setores, weighted_avg(x, w) AS renda_media,
    ifnull(sum(step * below * above), 0) / (sum(w) ** 2 * renda_media) AS gini
FROM steps
GROUP BY level, code
