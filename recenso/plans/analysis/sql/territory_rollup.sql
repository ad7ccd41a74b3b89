-- uses: sector_profile
SELECT
    CASE grouping(cd_uf, cd_municipio, cd_regional, cd_bairro)
        WHEN 0 THEN 'bairro' WHEN 1 THEN 'regional' WHEN 3 THEN 'municipio' WHEN 7 THEN 'uf' ELSE 'pais' END AS level,
    cd_uf, cd_municipio, cd_regional, cd_bairro,
    count(*) AS qtd_setores,
    sum(pop_total)::bigint AS pop_total,
    sum(domicilios_pp_ocupados)::bigint AS domicilios_pp_ocupados,
    sum(area_km2) AS area_km2_total,
    sum(pop_total) / nullif(area_km2_total, 0) AS densidade_demografica,
    weighted_avg(renda_media_responsavel, heads) AS renda_media
FROM (
    SELECT *, if(renda_media_responsavel > 0 AND responsaveis_domicilio > 0, responsaveis_domicilio, NULL) AS heads
    FROM sector_profile
)
GROUP BY ROLLUP (cd_uf, cd_municipio, cd_regional, cd_bairro)
HAVING count(*) > 0
