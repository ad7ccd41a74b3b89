-- The valid sectors of the default municipality with their measures. Listings elsewhere don't count against them.
-- uses: sector_places, sector_measures
SELECT *
FROM (FROM sector_places WHERE cd_municipio = '3106200' QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1)
JOIN sector_measures USING (cd_setor)
WHERE (area_km2 < 0) IS NOT TRUE
