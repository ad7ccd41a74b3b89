-- uses: sector_profile
WITH indicator_rows (cd_municipio, indicador, present, measures) AS (
    SELECT cd_municipio, 'indicador_populacao', has_populacao, [*COLUMNS('^pop_')] FROM sector_profile
    UNION ALL
    SELECT cd_municipio, 'indicador_renda', has_renda, [*COLUMNS('responsave|moradores')] FROM sector_profile
    UNION ALL
    SELECT cd_municipio, 'indicador_saneamento', has_saneamento, [*COLUMNS('^(domicilios|agua|esgoto|lixo)_')]
    FROM sector_profile
    UNION ALL
    SELECT cd_municipio, 'indicador_alfabetizacao', has_alfabetizacao, [*COLUMNS('^alf_')] FROM sector_profile
)
SELECT *, (qtd_setores - missing_sectors - empty_sectors) / qtd_setores AS coverage
FROM (
    SELECT
        cd_municipio,
        indicador,
        count(*) AS qtd_setores,
        count(*) FILTER (NOT present) AS missing_sectors,
        count(*) FILTER (present AND list_count(measures) = 0) AS empty_sectors,
        count(*) FILTER (list_count(measures) = len(measures)) AS complete_sectors
    FROM indicator_rows
    GROUP BY ALL
)
