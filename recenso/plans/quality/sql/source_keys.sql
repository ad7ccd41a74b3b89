-- The key of every row of the six indicator files.
SELECT 'stg_demografia' AS tabela, cd_setor FROM stg_demografia
UNION ALL SELECT 'stg_domicilio1', cd_setor FROM stg_domicilio1
UNION ALL SELECT 'stg_domicilio2', setor FROM stg_domicilio2
UNION ALL SELECT 'stg_domicilio3', setor FROM stg_domicilio3
UNION ALL SELECT 'stg_renda_responsavel', cd_setor FROM stg_renda_responsavel
UNION ALL SELECT 'stg_alfabetizacao', cd_setor FROM stg_alfabetizacao
