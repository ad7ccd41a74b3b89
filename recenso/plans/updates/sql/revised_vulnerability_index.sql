-- The national vulnerability report, rebuilt in full with every revision applied.
-- uses: revised_profile as sector_profile, national_vulnerability_index
SELECT * FROM national_vulnerability_index
