-- uses: territory_rows, check_primary_key, check_not_null
WITH areas AS (
    SELECT cd_municipio, arg_min_null(area, area_text) AS area
    FROM territory_rows
    WHERE cd_setor IS NOT NULL
    GROUP BY cd_municipio, cd_setor, id_bairro
), faults AS (
    SELECT
        town AS cd_municipio,
        (SELECT count(*) FROM check_primary_key WHERE cd_municipio = town) AS repeated_keys,
        (SELECT count(*) FROM check_not_null WHERE cd_municipio = town) AS unfilled_columns,
        (SELECT count(*) FROM areas WHERE cd_municipio = town AND area < 0) AS negative_areas
    FROM (SELECT DISTINCT cd_municipio AS town FROM territory_rows)
)
SELECT cd_municipio, repeated_keys + unfilled_columns + negative_areas = 0 AS ready, * EXCLUDE (cd_municipio)
FROM faults
