-- Whole and fractional earnings are summed apart, so that the order of the rows can't decide a half cent.
-- uses: sector_profile
SELECT
    cd_municipio, cd_regional, nm_regional, nm_bairro,
    round(connected / households * 10000) / 10000 * 100 AS perc_esgoto,
    round(earnings / heads * 100) / 100 AS renda_media_bairro
FROM (
    SELECT
        cd_municipio, cd_regional, nm_regional, nm_bairro,
        sum(domicilios_pp_ocupados) AS households, sum(esgoto_rede_geral) AS connected,
        sum(responsaveis_domicilio) AS heads, sum(floor(earned)) + sum(earned - floor(earned)) AS earnings
    FROM (SELECT *, responsaveis_domicilio * renda_media_responsavel AS earned FROM sector_profile)
    WHERE COLUMNS(['responsaveis_domicilio', 'domicilios_pp_ocupados']) > 0
    GROUP BY ALL
)
WHERE households >= 30
