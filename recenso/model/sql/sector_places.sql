-- One row per sector and place that lists it.
-- uses: territory_rows
SELECT * EXCLUDE (situacao, area_text, area), min(situacao) AS situacao, arg_min_null(area, area_text) AS area_km2
FROM territory_rows
WHERE cd_setor IS NOT NULL
GROUP BY ALL
