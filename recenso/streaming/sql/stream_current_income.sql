-- uses: income_revision_upsert, national_sectors
SELECT
    cd_municipio, id_bairro, count(*) AS qtd_setores, count(id_revisao) AS revised_sectors,
    weighted_avg(renda_media_responsavel, responsaveis_domicilio) AS renda_media
FROM income_revision_upsert JOIN national_sectors USING (cd_setor)
WHERE renda_media_responsavel > 0 AND responsaveis_domicilio > 0
GROUP BY cd_municipio, id_bairro
