-- Every cell of the indicator files that reads as a number.
-- uses: parsed_counts, parsed_incomes
SELECT cd_setor, variavel, valor::double AS valor
FROM (UNPIVOT parsed_counts ON COLUMNS('^v\d+$') INTO NAME variavel VALUE valor)
UNION ALL
SELECT cd_setor, variavel, valor
FROM (UNPIVOT parsed_incomes ON COLUMNS('^v\d+$') INTO NAME variavel VALUE valor)
WHERE source = 'stg_renda_responsavel'
