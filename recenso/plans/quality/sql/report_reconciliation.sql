-- uses: sector_profile
WITH sectors AS (
    SELECT
        *,
        responsaveis_domicilio > 0 AND domicilios_pp_ocupados > 0 AS inhabited,
        renda_media_responsavel IS NULL OR esgoto_rede_geral IS NULL AS withheld
    FROM sector_profile
), demands AS (
    SELECT
        *, 'national_income_inequality' AS report, has_renda AS present,
        responsaveis_domicilio > 0 AND renda_media_responsavel > 0 AND renda_mediana_responsavel > 0 AS positive,
        false AS gap, NULL::int AS minimum
    FROM sectors
    UNION ALL
    SELECT *, 'national_sanitation_vs_income', has_renda AND has_saneamento, inhabited, withheld, 30 FROM sectors
    UNION ALL
    SELECT
        *, 'national_vulnerability_index', has_renda AND has_saneamento AND has_alfabetizacao, inhabited,
        withheld OR alf_15mais_sabe_ler IS NULL OR alf_15mais_nao_sabe_ler IS NULL, 20
    FROM sectors
), judged AS (
    SELECT *, CASE
        WHEN NOT present THEN 'no_row'
        WHEN NOT ifnull(positive, false) THEN 'filtered'
        WHEN sum(domicilios_pp_ocupados) FILTER (present AND positive) OVER neighbourhood < minimum THEN 'small_group'
        WHEN gap THEN 'partial'
        ELSE 'complete' END AS outcome
    FROM demands
    WINDOW neighbourhood AS (PARTITION BY report, cd_municipio, cd_regional, nm_bairro)
)
SELECT cd_municipio, report, outcome, count(*) AS qtd_setores, try_cast(sum(pop_total) AS bigint) AS pop_total
FROM judged
GROUP BY ALL
