-- uses: municipal_profile as sector_profile, national_sanitation_vs_income
SELECT * EXCLUDE (cd_municipio, cd_regional) FROM national_sanitation_vs_income
