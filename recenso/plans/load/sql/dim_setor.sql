-- uses: territory_rows
SELECT cd_setor, id_bairro, min(situacao) AS situacao, arg_min_null(area, area_text) AS area_km2
FROM territory_rows
WHERE cd_municipio = '3106200' AND cd_setor IS NOT NULL
GROUP BY ALL
