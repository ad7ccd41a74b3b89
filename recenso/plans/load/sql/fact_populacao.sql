-- uses: population_rows, dim_setor
SELECT * FROM population_rows SEMI JOIN dim_setor USING (cd_setor)
