-- uses: territory_rows
SELECT DISTINCT cd_municipio, nm_municipio, cd_uf, nm_uf FROM territory_rows WHERE cd_municipio = '3106200'
