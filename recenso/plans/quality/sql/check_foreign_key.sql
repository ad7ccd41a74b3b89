-- uses: source_keys
SELECT tabela, cd_setor, count(*) AS registros
FROM source_keys ANTI JOIN (FROM stg_setores_br WHERE cd_setor <> '') USING (cd_setor)
WHERE cd_setor IS NOT NULL
GROUP BY ALL
