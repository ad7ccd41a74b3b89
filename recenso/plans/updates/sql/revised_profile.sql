-- The sector profile with each sector's current income in place of the census's.
-- uses: sector_profile, income_revision_upsert
SELECT *
FROM (SELECT COLUMNS(lambda name: NOT regexp_matches(name, 'responsave|moradores')) FROM sector_profile)
LEFT JOIN income_revision_upsert USING (cd_setor)
