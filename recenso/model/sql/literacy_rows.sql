-- Every literacy row of the country, repeats included.
-- uses: parsed_counts
SELECT
    cd_setor, v00900 AS alf_15mais_sabe_ler, v00901 AS alf_15mais_nao_sabe_ler,
    v00852 AS alf_15_29_sabe_ler, v00853 AS alf_15_29_nao_sabe_ler,
    v00854 AS alf_30_59_sabe_ler, v00855 AS alf_30_59_nao_sabe_ler,
    v00856 AS alf_60mais_sabe_ler, v00857 AS alf_60mais_nao_sabe_ler
FROM parsed_counts
WHERE source = 'stg_alfabetizacao'
