-- uses: sector_profile
SELECT
    cd_municipio,
    CASE upper(trim(situacao, ' '))
        WHEN 'URBANA' THEN 'urbana' WHEN 'RURAL' THEN 'rural' ELSE 'desconhecida' END AS zone,
    service,
    count(*) AS qtd_setores,
    sum(domicilios_pp_ocupados)::bigint AS households,
    sum(served)::bigint AS service_households,
    service_households / households AS share
FROM (UNPIVOT sector_profile ON COLUMNS('^(agua|esgoto|lixo)_') INTO NAME service VALUE served)
WHERE domicilios_pp_ocupados > 0
GROUP BY cd_municipio, zone, service
