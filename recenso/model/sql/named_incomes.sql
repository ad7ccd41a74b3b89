-- Income rows and revisions under the model's names.
-- uses: parsed_incomes
SELECT * RENAME (
    v06001 AS responsaveis_domicilio, v06002 AS moradores_domicilios, v06003 AS variancia_moradores,
    v06004 AS renda_media_responsavel, v06005 AS variancia_renda_responsavel, v06006 AS renda_mediana_responsavel
)
FROM parsed_incomes
