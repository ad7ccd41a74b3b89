-- uses: national_sectors
WITH RECURSIVE sectors AS (
    FROM national_sectors WHERE cd_regional <> 'SEM_REGIONAL'
), pieces AS (
    SELECT DISTINCT cd_municipio, cd_regional, cd_bairro FROM sectors WHERE cd_bairro <> 'SEM_BAIRRO'
), links AS (
    SELECT DISTINCT cd_municipio, one.cd_regional AS reached, other.cd_regional AS further
    FROM pieces AS one JOIN pieces AS other USING (cd_municipio, cd_bairro)
), reach AS (
    SELECT cd_municipio, cd_regional, cd_regional AS reached FROM sectors
    UNION
    SELECT cd_municipio, cd_regional, further FROM reach JOIN links USING (cd_municipio, reached)
)
SELECT
    cd_municipio, cd_regional, area_id,
    count(*) OVER area AS area_regionals, (sum(sectors) OVER area)::bigint AS area_sectors
FROM (SELECT cd_municipio, cd_regional, min(reached) AS area_id FROM reach GROUP BY ALL)
JOIN (SELECT cd_municipio, cd_regional, count(*) AS sectors FROM sectors GROUP BY ALL) USING (cd_municipio, cd_regional)
WINDOW area AS (PARTITION BY cd_municipio, area_id)
