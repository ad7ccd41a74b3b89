-- uses: territory_rows
SELECT DISTINCT cd_regional, nm_regional, cd_municipio FROM territory_rows WHERE cd_municipio = '3106200'
