-- Every population row of the country, repeats included.
-- uses: parsed_counts
SELECT
    cd_setor, v01006 AS pop_total, v01007 AS pop_masculina, v01008 AS pop_feminina,
    v01031 AS pop_0_4, v01032 AS pop_5_9, v01033 AS pop_10_14, v01034 AS pop_15_19, v01035 AS pop_20_24,
    v01036 AS pop_25_29, v01037 AS pop_30_39, v01038 AS pop_40_49, v01039 AS pop_50_59, v01040 AS pop_60_69,
    v01041 AS pop_70_mais
FROM parsed_counts
WHERE source = 'stg_demografia'
