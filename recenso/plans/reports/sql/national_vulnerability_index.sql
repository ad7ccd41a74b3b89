-- uses: vulnerability_standard_scores
SELECT
    cd_municipio, cd_regional, nm_regional, nm_bairro,
    round(income * 100) / 100 AS renda_media,
    round(sewer * 100 * 100) / 100 AS perc_esgoto,
    round(illiteracy * 100 * 100) / 100 AS perc_analfabetismo,
    round((z_illiteracy - z_income - z_sewer) * 100) / 100 AS indice_vulnerabilidade
FROM vulnerability_standard_scores
