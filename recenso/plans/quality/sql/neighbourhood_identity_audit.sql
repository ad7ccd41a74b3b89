-- uses: national_sectors
SELECT
    cd_municipio, cd_regional, cd_bairro, nm_bairro, count(*) AS qtd_setores,
    count(*) OVER (PARTITION BY cd_municipio, cd_bairro) AS regionals_spanned,
    count(*) OVER (PARTITION BY cd_municipio, cd_regional, nm_bairro) AS namesakes
FROM national_sectors
WHERE cd_bairro <> 'SEM_BAIRRO'
GROUP BY cd_municipio, cd_regional, cd_bairro, nm_bairro
QUALIFY regionals_spanned > 1 OR namesakes > 1
