UNPIVOT (
    SELECT
        (SELECT count(*) FROM stg_setores_br) AS stg_setores_br,
        (SELECT count(*) FROM stg_demografia) AS stg_demografia,
        (SELECT count(*) FROM stg_domicilio1) AS stg_domicilio1,
        (SELECT count(*) FROM stg_domicilio2) AS stg_domicilio2,
        (SELECT count(*) FROM stg_domicilio3) AS stg_domicilio3,
        (SELECT count(*) FROM stg_renda_responsavel) AS stg_renda_responsavel,
        (SELECT count(*) FROM stg_alfabetizacao) AS stg_alfabetizacao
) ON COLUMNS(*) INTO NAME tabela VALUE registros
