-- uses: sector_places
SELECT * FROM sector_places QUALIFY count(*) OVER (PARTITION BY cd_setor) = 1 AND (area_km2 < 0) IS NOT TRUE
