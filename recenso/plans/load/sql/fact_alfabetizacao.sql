-- uses: literacy_rows, dim_setor
SELECT * FROM literacy_rows SEMI JOIN dim_setor USING (cd_setor)
