-- uses: municipal_profile as sector_profile, national_vulnerability_index
SELECT * EXCLUDE (cd_municipio, cd_regional) FROM national_vulnerability_index
