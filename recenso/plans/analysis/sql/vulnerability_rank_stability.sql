-- uses: vulnerability_standard_scores
SELECT
    cd_municipio, cd_regional, nm_bairro,
    rank() OVER (municipality ORDER BY round((z_illiteracy - z_income - z_sewer) * 100) DESC) AS ranking,
    rank() OVER (municipality ORDER BY round((z_illiteracy - z_sewer) * 100) DESC) AS ranking_without_income,
    rank() OVER (municipality ORDER BY round((z_illiteracy - z_income) * 100) DESC) AS ranking_without_sewer,
    rank() OVER (municipality ORDER BY round((z_income + z_sewer) * 100)) AS ranking_without_illiteracy
FROM vulnerability_standard_scores
WHERE z_income + z_sewer + z_illiteracy IS NOT NULL
WINDOW municipality AS (PARTITION BY cd_municipio)
