-- Every household row of the country beside each service row with its key, or beside nulls.
-- uses: parsed_counts
SELECT *
FROM (SELECT cd_setor, v00001 AS domicilios_pp_ocupados FROM parsed_counts WHERE source = 'stg_domicilio1')
LEFT JOIN (
    SELECT
        cd_setor, v00111 AS agua_rede_geral, v00199 AS agua_encanada_interna, v00201 AS agua_nao_encanada,
        v00309 AS esgoto_rede_geral, v00397 AS lixo_coletado_servico, v00401 AS lixo_terreno_baldio
    FROM parsed_counts
    WHERE source = 'stg_domicilio2'
) USING (cd_setor)
