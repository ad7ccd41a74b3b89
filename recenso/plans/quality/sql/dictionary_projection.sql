-- uses: parsed_cells, variable_dictionary
SELECT cd_setor, variavel, campo, valor FROM parsed_cells JOIN variable_dictionary USING (variavel) WHERE cd_setor <> ''
