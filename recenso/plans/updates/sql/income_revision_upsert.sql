-- uses: income_events
SELECT * EXCLUDE (id_revisao, operacao, publicado_em), id_revisao
FROM income_events
QUALIFY row_number() OVER (PARTITION BY cd_setor ORDER BY publicado_em DESC NULLS LAST, id_revisao DESC) = 1
    AND operacao = 'upsert'
