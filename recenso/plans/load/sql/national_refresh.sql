-- uses: sector_profile, national_population_by_regional, national_densest_neighbourhoods
-- uses: national_income_inequality, national_sanitation_vs_income, national_vulnerability_index
SELECT cd_municipio, product, count(*) AS registros
FROM (
    SELECT cd_municipio, 'sector_profile' AS product FROM sector_profile
    UNION ALL SELECT cd_municipio, 'national_population_by_regional' FROM national_population_by_regional
    UNION ALL SELECT cd_municipio, 'national_densest_neighbourhoods' FROM national_densest_neighbourhoods
    UNION ALL SELECT cd_municipio, 'national_income_inequality' FROM national_income_inequality
    UNION ALL SELECT cd_municipio, 'national_sanitation_vs_income' FROM national_sanitation_vs_income
    UNION ALL SELECT cd_municipio, 'national_vulnerability_index' FROM national_vulnerability_index
)
GROUP BY ALL
