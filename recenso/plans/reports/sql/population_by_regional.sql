-- uses: municipal_profile as sector_profile, national_population_by_regional
SELECT * EXCLUDE (cd_municipio) FROM national_population_by_regional
