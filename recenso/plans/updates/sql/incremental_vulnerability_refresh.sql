-- uses: national_vulnerability_index, revised_vulnerability_index, income_events, national_sectors
SELECT
    cd_municipio, cd_regional, nm_bairro,
    CASE WHEN later.nm_regional IS NULL THEN 'before_only' WHEN earlier.nm_regional IS NULL THEN 'after_only'
        ELSE 'both' END AS presence,
    earlier.indice_vulnerabilidade AS index_before,
    later.indice_vulnerabilidade AS index_after
FROM national_vulnerability_index AS earlier
FULL JOIN revised_vulnerability_index AS later USING (cd_municipio, cd_regional, nm_bairro)
WHERE cd_municipio IN (
    SELECT cd_municipio FROM income_events JOIN national_sectors USING (cd_setor) WHERE id_revisao IS NOT NULL
)
