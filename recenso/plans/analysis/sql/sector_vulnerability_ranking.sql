-- uses: sector_profile
WITH taken AS (
    SELECT
        cd_setor,
        cd_municipio,
        renda_media_responsavel AS income,
        esgoto_rede_geral / domicilios_pp_ocupados AS sewer,
        alf_15mais_nao_sabe_ler / nullif(alf_15mais_sabe_ler::hugeint + alf_15mais_nao_sabe_ler, 0) AS illiteracy
    FROM sector_profile
    WHERE domicilios_pp_ocupados >= 20 AND responsaveis_domicilio > 0 AND income + sewer + illiteracy IS NOT NULL
), standardised AS (
    SELECT
        *,
        (COLUMNS('income|sewer|illiteracy') - avg(COLUMNS('income|sewer|illiteracy')) OVER ())
            / nullif(stddev_samp(COLUMNS('income|sewer|illiteracy')) OVER (), 0) AS 'z_\0'
    FROM taken
), scored AS (
    SELECT cd_setor, cd_municipio, round((z_illiteracy - z_income - z_sewer) * 100) / 100 AS indice_vulnerabilidade
    FROM standardised
)
SELECT
    *,
    row_number() OVER (ORDER BY indice_vulnerabilidade DESC, cd_setor) AS ranking,
    (1 + 10 * (ranking - 1) // count(*) OVER ())::int AS decile
FROM scored
WHERE indice_vulnerabilidade IS NOT NULL
