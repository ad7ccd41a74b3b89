-- uses: sector_profile
WITH deficits AS (
    SELECT
        cd_uf, cd_municipio, id_bairro, sum(greatest(domicilios_pp_ocupados - esgoto_rede_geral, 0))::bigint AS deficit
    FROM sector_profile
    WHERE domicilios_pp_ocupados > 0 AND esgoto_rede_geral >= 0
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER worst_first AS ranking, sum(deficit) OVER worst_first AS running,
        sum(deficit) OVER (PARTITION BY cd_uf) AS statewide
    FROM deficits
    WINDOW worst_first AS (PARTITION BY cd_uf ORDER BY deficit DESC, cd_municipio, id_bairro)
)
SELECT cd_uf, ranking, cd_municipio, id_bairro, deficit, running / statewide AS cumulative_share
FROM ranked
WHERE statewide > 0
QUALIFY ranking <= min(ranking) FILTER (2 * running >= statewide) OVER (PARTITION BY cd_uf)
