-- The rows of the income file and of its revisions with every variable read as a decimal.
SELECT
    source, cd_setor, id_revisao, operacao, publicado_em,
    CASE WHEN regexp_full_match(COLUMNS('^v\d+$'), '\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(replace(COLUMNS('^v\d+$'), ',', '.') AS double))
        THEN try_cast(replace(COLUMNS('^v\d+$'), ',', '.') AS double) END AS '\0'
FROM (
    SELECT 'stg_renda_responsavel' AS source, * FROM stg_renda_responsavel
    UNION ALL BY NAME SELECT 'renda_revisoes' AS source, * FROM renda_revisoes
)
