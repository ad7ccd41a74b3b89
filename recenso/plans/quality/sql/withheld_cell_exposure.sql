WITH identities (variables) AS (
    VALUES
        (['v01006', 'v01007', 'v01008']),
        (list_prepend('v01006', ['v0' || code FOR code IN range(1031, 1042)])),
        (['v00900', 'v00852', 'v00854', 'v00856']),
        (['v00901', 'v00853', 'v00855', 'v00857'])
), source_rows AS (
    SELECT 'stg_demografia' AS tabela, row_number() OVER () AS line, * FROM stg_demografia
    UNION ALL BY NAME
    SELECT 'stg_alfabetizacao' AS tabela, row_number() OVER () AS line, * FROM stg_alfabetizacao
), cells AS (
    SELECT *, regexp_full_match(cell, '[-+.\deE\s]+') AND try_cast(cell AS bigint) IS NOT NULL AS known
    FROM source_rows UNPIVOT INCLUDE NULLS (cell FOR variavel IN (COLUMNS('^v\d+$')))
), first_step AS (
    SELECT *, count(*) FILTER (known) OVER (PARTITION BY tabela, line, variables) = len(variables) - 1 AS direct
    FROM cells JOIN (SELECT variables, unnest(variables) AS variavel FROM identities) USING (variavel)
), judged AS (
    -- No chain of identities that share a cell is longer than two.
    SELECT
        *, direct OR count(*) FILTER (found) OVER (PARTITION BY tabela, line, variables) = len(variables) - 1 AS follows
    FROM (SELECT *, bool_or(known OR direct) OVER (PARTITION BY tabela, line, variavel) AS found FROM first_step)
)
SELECT tabela, variavel, count(DISTINCT line) AS withheld_cells, count(DISTINCT line) FILTER (follows) AS exposed_cells
FROM judged
WHERE cell = 'X'
GROUP BY ALL
