SELECT cd_mun AS cd_municipio, coluna, count(*) AS source_rows
FROM stg_setores_br UNPIVOT INCLUDE NULLS (cell FOR coluna IN (nm_mun AS nm_municipio, cd_uf, nm_uf))
WHERE cd_mun <> ''
GROUP BY ALL
HAVING count(cell) = 0
