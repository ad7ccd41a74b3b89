-- uses: income_rows, dim_setor
SELECT * FROM income_rows SEMI JOIN dim_setor USING (cd_setor)
