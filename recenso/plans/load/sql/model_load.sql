-- Parents and defaulted columns hold by construction, which leaves repeats, a nameless municipality and negative areas.
-- uses: dim_municipio, dim_regional, dim_bairro, dim_setor
-- uses: fact_populacao, fact_renda, fact_saneamento, fact_alfabetizacao
WITH model_rows (tabela, key, faulty) AS (
    SELECT 'municipio', cd_municipio, (nm_municipio || cd_uf || nm_uf) IS NULL FROM dim_municipio
    UNION ALL SELECT 'regional', cd_regional, false FROM dim_regional
    UNION ALL SELECT 'bairro', id_bairro, false FROM dim_bairro
    UNION ALL SELECT 'setor_censitario', cd_setor, area_km2 < 0 FROM dim_setor
    UNION ALL SELECT 'indicador_populacao', cd_setor, false FROM fact_populacao
    UNION ALL SELECT 'indicador_renda', cd_setor, false FROM fact_renda
    UNION ALL SELECT 'indicador_saneamento', cd_setor, false FROM fact_saneamento
    UNION ALL SELECT 'indicador_alfabetizacao', cd_setor, false FROM fact_alfabetizacao
), model_tables (tabela) AS (
    SELECT unnest([
        'municipio', 'regional', 'bairro', 'setor_censitario',
        'indicador_populacao', 'indicador_renda', 'indicador_saneamento', 'indicador_alfabetizacao'
    ])
), counted AS (
    SELECT tabela, count(key) AS registros, count(key) FILTER (faulty OR copies > 1) AS violations
    FROM model_tables
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY tabela, key) AS copies FROM model_rows) USING (tabela)
    GROUP BY ALL
)
SELECT *, max(violations) OVER () = 0 AS written FROM counted
