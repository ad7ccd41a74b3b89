-- uses: sanitation_rows, dim_setor
SELECT * FROM sanitation_rows SEMI JOIN dim_setor USING (cd_setor)
