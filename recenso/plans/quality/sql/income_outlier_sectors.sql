-- uses: sector_profile
WITH centred AS (
    SELECT
        cd_setor, cd_municipio, renda_media_responsavel,
        median(renda_media_responsavel) OVER (PARTITION BY cd_municipio) AS median_income
    FROM sector_profile
    WHERE renda_media_responsavel > 0
), spread AS (
    SELECT *, median(abs(renda_media_responsavel - median_income)) OVER (PARTITION BY cd_municipio) AS median_deviation
    FROM centred
)
SELECT *, 0.6745::double * (renda_media_responsavel - median_income) / median_deviation AS robust_z
FROM spread
WHERE median_deviation > 0 AND abs(robust_z) > 3.5
