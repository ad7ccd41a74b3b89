-- uses: sector_profile
WITH in_units AS (
    SELECT
        cd_setor, cd_municipio, renda_media_responsavel AS income,
        if(income > 0 AND responsaveis_domicilio > 0, responsaveis_domicilio, NULL) AS weight,
        unnest([1, 2, 3, 4]) AS distance,
        unnest(['bairro', 'regional', 'municipio', 'pais']) AS level,
        unnest([[cd_municipio, id_bairro], [cd_municipio, cd_regional], [cd_municipio], []]) AS unit
    FROM sector_profile
), offers AS (
    SELECT *, count(weight) OVER enclosing AS donors,
        sum(weight * income) OVER enclosing / sum(weight) OVER enclosing AS mean
    FROM in_units
    WINDOW enclosing AS (PARTITION BY level, unit)
)
SELECT cd_setor, cd_municipio, if(donors > 0, level, NULL) AS source_level, donors, mean AS renda_imputada
FROM offers
WHERE income IS NULL
QUALIFY row_number() OVER (PARTITION BY cd_setor ORDER BY donors = 0, distance) = 1
