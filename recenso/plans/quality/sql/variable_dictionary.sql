-- The census variables that the model keeps.
SELECT tabela, unnest(map_keys(variables)) AS variavel, unnest(map_values(variables)) AS campo
FROM (VALUES
    ('stg_demografia', MAP {
        'v01006': 'pop_total', 'v01007': 'pop_masculina', 'v01008': 'pop_feminina', 'v01031': 'pop_0_4',
        'v01032': 'pop_5_9', 'v01033': 'pop_10_14', 'v01034': 'pop_15_19', 'v01035': 'pop_20_24',
        'v01036': 'pop_25_29', 'v01037': 'pop_30_39', 'v01038': 'pop_40_49', 'v01039': 'pop_50_59',
        'v01040': 'pop_60_69', 'v01041': 'pop_70_mais'
    }),
    ('stg_renda_responsavel', MAP {
        'v06001': 'responsaveis_domicilio', 'v06002': 'moradores_domicilios', 'v06003': 'variancia_moradores',
        'v06004': 'renda_media_responsavel', 'v06005': 'variancia_renda_responsavel',
        'v06006': 'renda_mediana_responsavel'
    }),
    ('stg_domicilio1', MAP {'v00001': 'domicilios_pp_ocupados'}),
    ('stg_domicilio2', MAP {
        'v00111': 'agua_rede_geral', 'v00199': 'agua_encanada_interna', 'v00201': 'agua_nao_encanada',
        'v00309': 'esgoto_rede_geral', 'v00397': 'lixo_coletado_servico', 'v00401': 'lixo_terreno_baldio'
    }),
    ('stg_alfabetizacao', MAP {
        'v00900': 'alf_15mais_sabe_ler', 'v00901': 'alf_15mais_nao_sabe_ler',
        'v00852': 'alf_15_29_sabe_ler', 'v00853': 'alf_15_29_nao_sabe_ler',
        'v00854': 'alf_30_59_sabe_ler', 'v00855': 'alf_30_59_nao_sabe_ler',
        'v00856': 'alf_60mais_sabe_ler', 'v00857': 'alf_60mais_nao_sabe_ler'
    })
) AS sources (tabela, variables)
