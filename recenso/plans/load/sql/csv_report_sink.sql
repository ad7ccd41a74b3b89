-- uses: national_sectors
SELECT
    row_number() OVER (ORDER BY area_km2 DESC NULLS LAST, cd_setor) AS line_no,
    cd_setor, nullif(nm_municipio, '') AS nm_municipio, nm_regional, nm_bairro, area_km2
FROM national_sectors
