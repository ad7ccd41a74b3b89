-- Each neighbourhood's three indicators before rounding.
-- Whole and fractional earnings are summed apart, so that the order of the rows can't decide a half cent.
-- uses: sector_profile
SELECT
    cd_municipio, cd_regional, nm_regional, nm_bairro,
    earnings / heads AS income, connected / households AS sewer, illiterate / nullif(adults, 0) AS illiteracy
FROM (
    SELECT
        cd_municipio, cd_regional, nm_regional, nm_bairro,
        sum(domicilios_pp_ocupados) AS households, sum(esgoto_rede_geral) AS connected,
        sum(responsaveis_domicilio) AS heads, sum(floor(earned)) + sum(earned - floor(earned)) AS earnings,
        sum(alf_15mais_nao_sabe_ler) AS illiterate,
        sum(alf_15mais_sabe_ler::hugeint + alf_15mais_nao_sabe_ler) AS adults
    FROM (SELECT *, responsaveis_domicilio * renda_media_responsavel AS earned FROM sector_profile)
    WHERE has_alfabetizacao AND COLUMNS(['responsaveis_domicilio', 'domicilios_pp_ocupados']) > 0
    GROUP BY ALL
)
WHERE households >= 20
