-- uses: sector_profile
SELECT *, pop_total / nullif(area_km2_total, 0) AS densidade_demografica
FROM (
    SELECT
        cd_municipio, nm_regional, count(DISTINCT id_bairro) AS qtd_bairros, count(*) AS qtd_setores,
        sum(pop_total)::bigint AS pop_total, sum(area_km2) AS area_km2_total
    FROM sector_profile
    GROUP BY ALL
)
