-- uses: parsed_cells, territory_cells, variable_dictionary, staging_row_counts
WITH raw AS (
    SELECT area_km2 FROM stg_setores_br
    UNION ALL BY NAME FROM stg_demografia
    UNION ALL BY NAME FROM stg_domicilio1
    UNION ALL BY NAME FROM stg_domicilio2
    UNION ALL BY NAME FROM stg_renda_responsavel
    UNION ALL BY NAME FROM stg_alfabetizacao
), cells AS (
    SELECT variavel, cell FROM (UNPIVOT raw ON COLUMNS(*) INTO NAME variavel VALUE cell) WHERE cell <> ''
    UNION ALL BY NAME SELECT variavel, valor FROM parsed_cells
    UNION ALL BY NAME SELECT 'area_km2' AS variavel, area AS valor FROM territory_cells
)
SELECT
    tabela,
    variavel,
    registros - count(cell) AS blank_cells,
    count(*) FILTER (cell = 'X') AS withheld_cells,
    count(*) FILTER (cell <> 'X') - count(valor) AS unreadable_cells,
    count(valor) AS parsed_cells,
    min(valor) AS min_value,
    max(valor) AS max_value
FROM (SELECT tabela, variavel FROM variable_dictionary UNION ALL VALUES ('stg_setores_br', 'area_km2'))
JOIN staging_row_counts USING (tabela)
LEFT JOIN cells USING (variavel)
GROUP BY tabela, variavel, registros
