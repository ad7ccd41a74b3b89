-- uses: national_sectors, sector_measures
SELECT * FROM national_sectors JOIN sector_measures USING (cd_setor)
