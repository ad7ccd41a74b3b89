-- uses: sector_profile
SELECT
    cd_municipio, cd_regional, count(*) AS qtd_setores,
    count(*) FILTER (has_populacao) AS reported_sectors,
    count(*) FILTER (arrived AND NOT has_populacao) AS conflicting_sectors,
    sum(pop_total)::bigint AS pop_total
FROM (SELECT *, cd_setor IN (SELECT cd_setor FROM stg_demografia) AS arrived FROM sector_profile)
GROUP BY ALL
HAVING bool_or(arrived)
