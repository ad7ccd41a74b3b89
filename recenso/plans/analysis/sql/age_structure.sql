-- uses: sector_profile
WITH totals AS (
    SELECT cd_municipio, count(*) AS qtd_setores, sum(COLUMNS('^pop_(\d.*|masculina|feminina)'))::bigint AS '\0'
    FROM sector_profile
    WHERE COLUMNS('^pop_(\d|masculina|feminina)') >= 0
    GROUP BY cd_municipio
), bands AS (
    SELECT *, sum(people) OVER (PARTITION BY cd_municipio ORDER BY age) AS reached,
        sum(people) OVER (PARTITION BY cd_municipio) / 2 AS half
    FROM (
        SELECT cd_municipio, split_part(band, '_', 2)::int AS age, people
        FROM (UNPIVOT totals ON COLUMNS('^pop_\d') INTO NAME band VALUE people)
    )
), groups AS (
    SELECT
        cd_municipio,
        sum(people) FILTER (age < 15)::bigint AS pop_0_14,
        sum(people) FILTER (age BETWEEN 15 AND 59)::bigint AS pop_15_59,
        sum(people) FILTER (age >= 60)::bigint AS pop_60_mais,
        arg_min(least(70, age + if(age < 30, 5, 10) * (half - reached + people) / people), age)
            FILTER (reached >= half AND half > 0) AS median_age
    FROM bands
    GROUP BY cd_municipio
)
SELECT
    cd_municipio, qtd_setores, pop_0_14, pop_15_59, pop_60_mais,
    (pop_0_14 + pop_60_mais) / nullif(pop_15_59, 0) AS dependency_ratio,
    pop_masculina / nullif(pop_feminina, 0) AS sex_ratio,
    median_age
FROM totals JOIN groups USING (cd_municipio)
