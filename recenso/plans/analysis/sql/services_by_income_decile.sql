-- uses: sector_profile
WITH taken AS (
    SELECT *, domicilios_pp_ocupados AS homes, renda_media_responsavel AS income
    FROM sector_profile
    WHERE homes > 0 AND income > 0
), placed AS (
    SELECT *, sum(homes) OVER (ORDER BY income) - sum(homes) OVER (PARTITION BY income) AS poorer,
        sum(homes) OVER () AS everyone
    FROM taken
)
SELECT
    (1 + 10 * poorer // everyone)::int AS decile,
    count(*) AS qtd_setores,
    sum(homes)::bigint AS households,
    min(income) AS min_income,
    max(income) AS max_income,
    sum(agua_rede_geral) / sum(homes) FILTER (agua_rede_geral IS NOT NULL) AS water_share,
    sum(esgoto_rede_geral) / sum(homes) FILTER (esgoto_rede_geral IS NOT NULL) AS sewer_share,
    sum(lixo_coletado_servico) / sum(homes) FILTER (lixo_coletado_servico IS NOT NULL) AS refuse_share
FROM placed
GROUP BY decile
