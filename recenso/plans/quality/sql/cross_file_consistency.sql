-- uses: sector_profile
SELECT
    cd_municipio, figure, count(*) AS compared_sectors,
    count(*) FILTER (10 * abs(one - other) > greatest(abs(one), abs(other))) AS disagreeing_sectors,
    max(abs(one - other)) AS largest_gap
FROM (
    SELECT
        cd_municipio,
        unnest(['residents', 'households', 'adults']) AS figure,
        unnest([
            pop_total,
            domicilios_pp_ocupados,
            pop_15_19 + pop_20_24 + pop_25_29 + pop_30_39 + pop_40_49 + pop_50_59 + pop_60_69 + pop_70_mais
        ]) AS one,
        unnest([moradores_domicilios, responsaveis_domicilio, alf_15mais_sabe_ler + alf_15mais_nao_sabe_ler]) AS other
    FROM sector_profile
)
WHERE one - other IS NOT NULL
GROUP BY ALL
