-- uses: sector_places, national_sectors, population_rows, income_rows, sanitation_rows, literacy_rows
SELECT
    'setor_censitario' AS tabela, cd_setor,
    if(count(*) > 1, 'several_places', 'negative_area') AS reason, count(*) AS versions
FROM sector_places ANTI JOIN national_sectors USING (cd_setor)
GROUP BY cd_setor
UNION ALL
SELECT tabela, cd_setor, 'conflicting_values', count(*)
FROM (
    SELECT DISTINCT 'indicador_populacao' AS tabela, * FROM population_rows
    UNION ALL BY NAME SELECT DISTINCT 'indicador_renda' AS tabela, * FROM income_rows
    UNION ALL BY NAME SELECT DISTINCT 'indicador_saneamento' AS tabela, * FROM sanitation_rows
    UNION ALL BY NAME SELECT DISTINCT 'indicador_alfabetizacao' AS tabela, * FROM literacy_rows
) SEMI JOIN national_sectors USING (cd_setor)
GROUP BY tabela, cd_setor
HAVING count(*) > 1
