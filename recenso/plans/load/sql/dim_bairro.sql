-- uses: territory_rows
SELECT DISTINCT id_bairro, cd_bairro, nm_bairro, cd_regional FROM territory_rows WHERE cd_municipio = '3106200'
