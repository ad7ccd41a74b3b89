-- uses: check_foreign_key, source_keys
SELECT
    tabela, cd_setor, repaired_key, registros,
    NOT EXISTS (FROM source_keys AS own WHERE own.tabela = orphan.tabela AND own.cd_setor = repaired_key) AS fills_gap
FROM (
    SELECT *, regexp_extract(cd_setor, '^\s*(\d+)([A-Za-z]+|[.,]0+)?\s*$', 1) AS repaired_key FROM check_foreign_key
) AS orphan
WHERE repaired_key IN (SELECT cd_setor FROM stg_setores_br WHERE cd_setor <> '')
