-- The territory file with each row's area read as a decimal.
SELECT
    *,
    CASE WHEN regexp_full_match(area_km2, '\s*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?\s*') AND isfinite(number)
        THEN number END AS area
FROM (SELECT *, try_cast(replace(area_km2, ',', '.') AS double) AS number FROM stg_setores_br)
