-- uses: territory_rows, population_rows, income_rows, sanitation_rows, literacy_rows
WITH indicator_keys (tabela, cd_setor) AS (
    SELECT 'indicador_populacao', cd_setor FROM population_rows
    UNION ALL SELECT 'indicador_renda', cd_setor FROM income_rows
    UNION ALL SELECT 'indicador_saneamento', cd_setor FROM sanitation_rows
    UNION ALL SELECT 'indicador_alfabetizacao', cd_setor FROM literacy_rows
), model_keys (cd_municipio, tabela, key_value) AS (
    SELECT cd_municipio, 'bairro', id_bairro
    FROM (SELECT DISTINCT cd_municipio, cd_regional, cd_bairro, id_bairro FROM territory_rows)
    UNION ALL
    SELECT cd_municipio, 'setor_censitario', cd_setor
    FROM (SELECT DISTINCT cd_municipio, id_bairro, cd_setor FROM territory_rows WHERE cd_setor IS NOT NULL)
    UNION ALL
    SELECT cd_municipio, tabela, cd_setor
    FROM (SELECT DISTINCT cd_municipio, cd_setor FROM territory_rows) JOIN indicator_keys USING (cd_setor)
)
SELECT *, count(*) AS registros FROM model_keys GROUP BY ALL HAVING count(*) > 1
