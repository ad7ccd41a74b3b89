-- Every sector code with the indicator rows that don't conflict.
-- uses: sector_places, population_rows, income_rows, sanitation_rows, literacy_rows
SELECT
    population.cd_setor IS NOT NULL AS has_populacao,
    income.cd_setor IS NOT NULL AS has_renda,
    sanitation.cd_setor IS NOT NULL AS has_saneamento,
    literacy.cd_setor IS NOT NULL AS has_alfabetizacao,
    *
FROM (SELECT DISTINCT cd_setor FROM sector_places)
LEFT JOIN (
    FROM (SELECT DISTINCT * FROM population_rows) QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1
) AS population USING (cd_setor)
LEFT JOIN (
    FROM (SELECT DISTINCT * FROM income_rows) QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1
) AS income USING (cd_setor)
LEFT JOIN (
    FROM (SELECT DISTINCT * FROM sanitation_rows) QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1
) AS sanitation USING (cd_setor)
LEFT JOIN (
    FROM (SELECT DISTINCT * FROM literacy_rows) QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1
) AS literacy USING (cd_setor)
