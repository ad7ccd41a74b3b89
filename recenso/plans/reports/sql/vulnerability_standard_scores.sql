-- Each neighbourhood's three indicators as standard scores within its municipality.
-- uses: vulnerability_indicators
SELECT
    *,
    (COLUMNS('income|sewer|illiteracy') - avg(COLUMNS('income|sewer|illiteracy')) OVER (PARTITION BY cd_municipio))
        / nullif(stddev_samp(COLUMNS('income|sewer|illiteracy')) OVER (PARTITION BY cd_municipio), 0) AS 'z_\0'
FROM vulnerability_indicators
