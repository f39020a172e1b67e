-- uses: grid_rows
-- One row per grid hour and measured column: its value on the line between its neighbours, and its age.
WITH numbers AS (
    SELECT city_name, slot, timestamp, is_observed,
           COLUMNS(* EXCLUDE (city_name, slot, timestamp, is_observed))::DOUBLE
    FROM grid_rows
), cells AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value)
    FROM numbers UNPIVOT INCLUDE NULLS (
        value FOR name IN (COLUMNS(* EXCLUDE (city_name, slot, timestamp, is_observed)))
    )
), anchored AS (
    SELECT *,
           last_value(value IGNORE NULLS) OVER behind AS v0, max(slot) FILTER (value IS NOT NULL) OVER behind AS t0,
           last_value(value IGNORE NULLS) OVER ahead AS v1, min(slot) FILTER (value IS NOT NULL) OVER ahead AS t1
    FROM cells
    WINDOW behind AS (PARTITION BY city_name, name ORDER BY slot),
           ahead AS (PARTITION BY city_name, name ORDER BY slot DESC)
)
SELECT city_name, timestamp, is_observed, name, slot - t0 AS age,
       coalesce(value, (v1 - v0) / (t1 - t0) * (slot - t0) + v0, v0) AS value
FROM anchored
