-- uses: sector_profile
WITH bands AS (
    SELECT
        cd_municipio, cd_regional, band,
        sum(can + cannot) FILTER (can >= 0 AND cannot >= 0) AS people,
        sum(cannot) FILTER (can >= 0 AND cannot >= 0) / nullif(people, 0) AS rate
    FROM (
        SELECT
            cd_municipio, cd_regional,
            unnest(['15_29', '30_59', '60mais']) AS band,
            unnest([alf_15_29_sabe_ler, alf_30_59_sabe_ler, alf_60mais_sabe_ler]) AS can,
            unnest([alf_15_29_nao_sabe_ler, alf_30_59_nao_sabe_ler, alf_60mais_nao_sabe_ler]) AS cannot
        FROM sector_profile
    )
    GROUP BY cd_municipio, cd_regional, band
)
SELECT
    cd_municipio, cd_regional,
    max(rate) FILTER (band = '15_29') AS rate_15_29,
    max(rate) FILTER (band = '30_59') AS rate_30_59,
    max(rate) FILTER (band = '60mais') AS rate_60mais,
    if(count(rate) = 3, weighted_avg(rate, nationwide), NULL) AS standardised_rate
FROM (SELECT *, sum(people) OVER (PARTITION BY band) AS nationwide FROM bands)
GROUP BY cd_municipio, cd_regional
