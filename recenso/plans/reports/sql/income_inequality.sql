-- uses: municipal_profile as sector_profile, national_income_inequality
SELECT * EXCLUDE (cd_municipio, cd_regional) FROM national_income_inequality
