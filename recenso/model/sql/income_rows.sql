-- Every income row of the country, repeats included.
-- uses: named_incomes
SELECT * EXCLUDE (source, id_revisao, operacao, publicado_em) FROM named_incomes WHERE source = 'stg_renda_responsavel'
