-- The rows of the four count files with every variable read as a number.
SELECT
    source,
    cd_setor,
    CASE WHEN regexp_full_match(COLUMNS('^v\d+$'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(COLUMNS('^v\d+$') AS bigint) END AS '\0'
FROM (
    SELECT 'stg_demografia' AS source, * FROM stg_demografia
    UNION ALL BY NAME SELECT 'stg_domicilio1' AS source, * FROM stg_domicilio1
    UNION ALL BY NAME SELECT 'stg_domicilio2' AS source, * RENAME (setor AS cd_setor) FROM stg_domicilio2
    UNION ALL BY NAME SELECT 'stg_alfabetizacao' AS source, * FROM stg_alfabetizacao
)
