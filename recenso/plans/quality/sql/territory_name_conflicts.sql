WITH spellings AS (
    SELECT cd_municipio, level, code, name, count(*) AS uses
    FROM (
        SELECT
            cd_mun AS cd_municipio,
            unnest(['municipio', 'regional', 'bairro']) AS level,
            unnest([cd_mun, cd_subdist, cd_bairro]) AS code,
            unnest([nm_mun, nm_subdist, nm_bairro]) AS name
        FROM stg_setores_br
    )
    WHERE cd_municipio <> '' AND code <> '' AND name <> ''
    GROUP BY ALL
)
SELECT
    cd_municipio, level, code, count(*) AS spellings, sum(uses)::bigint AS registros, min(name) AS smallest_name,
    first(name ORDER BY uses DESC, name) AS usual_name, max(uses) AS usual_rows
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
