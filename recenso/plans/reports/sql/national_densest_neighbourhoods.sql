-- uses: sector_profile
WITH totals AS (
    SELECT cd_municipio, nm_regional, nm_bairro, count(*) AS sectors, sum(pop_total) AS people, sum(area_km2) AS area
    FROM sector_profile
    GROUP BY ALL
), dense AS (
    SELECT *, round(people / area * 100) / 100 AS density FROM totals WHERE area > 0 AND people IS NOT NULL
)
SELECT
    cd_municipio,
    row_number() OVER (PARTITION BY cd_municipio ORDER BY density DESC, nm_regional, nm_bairro)::int AS ranking,
    nm_regional, nm_bairro, sectors AS qtd_setores, people::bigint AS pop_total,
    round(area * 10000) / 10000 AS area_km2_total, density AS densidade_demografica
FROM dense
QUALIFY ranking <= 10
