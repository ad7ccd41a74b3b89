-- uses: income_events
WITH counting AS (
    FROM income_events QUALIFY row_number() OVER (PARTITION BY cd_setor, publicado_em ORDER BY id_revisao DESC) = 1
), periods AS (
    SELECT *, lead(publicado_em) OVER (PARTITION BY cd_setor ORDER BY publicado_em NULLS FIRST) AS valid_to
    FROM counting
)
SELECT
    cd_setor,
    row_number() OVER (PARTITION BY cd_setor ORDER BY publicado_em NULLS FIRST)::int AS version,
    id_revisao,
    publicado_em AS valid_from,
    valid_to,
    COLUMNS('responsave|moradores')
FROM periods
WHERE operacao = 'upsert'
