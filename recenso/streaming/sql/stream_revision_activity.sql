-- uses: national_sectors
SELECT
    make_timestamp(epoch_us(publicado_em))::date AS day,
    ifnull(cd_uf, 'SEM_UF') AS cd_uf,
    count(*) AS revisions,
    count(*) FILTER (operacao = 'delete') AS deletes,
    count(DISTINCT cd_setor) AS sectors,
    count(*) FILTER (epoch_us(recebido_em) - epoch_us(publicado_em) > 86400000000) AS late_revisions
FROM (SELECT DISTINCT * FROM renda_revisoes WHERE publicado_em IS NOT NULL)
LEFT JOIN national_sectors USING (cd_setor)
GROUP BY 1, 2
