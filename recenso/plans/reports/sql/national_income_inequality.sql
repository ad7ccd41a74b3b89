-- uses: sector_profile
SELECT *, renda_media_ponderada / renda_mediana_bairro AS razao_media_mediana
FROM (
    SELECT
        cd_municipio, cd_regional, nm_regional, nm_bairro,
        weighted_avg(renda_media_responsavel, responsaveis_domicilio) AS renda_media_ponderada,
        median(renda_mediana_responsavel) AS renda_mediana_bairro
    FROM sector_profile
    WHERE COLUMNS(['responsaveis_domicilio', 'renda_media_responsavel', 'renda_mediana_responsavel']) > 0
    GROUP BY cd_municipio, cd_regional, nm_regional, nm_bairro
)
