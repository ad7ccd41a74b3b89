-- uses: municipal_profile as sector_profile, national_densest_neighbourhoods
SELECT * EXCLUDE (cd_municipio, ranking) FROM national_densest_neighbourhoods
