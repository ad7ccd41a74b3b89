-- uses: parsed_counts, territory_cells
WITH verdicts AS (
    SELECT
        cd_setor,
        v01007::hugeint + v01008 = v01006 AS sex_total,
        v01031::hugeint + v01032 + v01033 + v01034 + v01035 + v01036 + v01037 + v01038 + v01039 + v01040 + v01041
            = v01006 AS age_total,
        v00852::hugeint + v00854 + v00856 = v00900 AS literate_total,
        v00853::hugeint + v00855 + v00857 = v00901 AS illiterate_total,
        v00309 <= max(v00001) OVER (PARTITION BY cd_setor) AS sewer_households
    FROM parsed_counts
    UNION ALL BY NAME
    SELECT cd_setor, area >= 0 AS area FROM territory_cells
)
SELECT cd_setor, rule, count(*) AS registros
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (cd_setor)) INTO NAME rule VALUE holds)
WHERE cd_setor <> '' AND NOT holds
GROUP BY ALL
