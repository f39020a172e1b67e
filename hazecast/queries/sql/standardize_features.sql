-- uses: pooled_splits
WITH used AS (
    SELECT * EXCLUDE (horizon_hours, aqi_target, aqi_delta, is_imputed, test_start)
    FROM pooled_splits
    WHERE horizon_hours = 72 AND split != 'purged'
)
SELECT city_name, timestamp, split,
       (COLUMNS(* EXCLUDE (city_name, timestamp, split))
        - avg(COLUMNS(* EXCLUDE (city_name, timestamp, split))) FILTER (split = 'train') OVER ())
       / coalesce(nullif(greatest(
           stddev_pop(COLUMNS(* EXCLUDE (city_name, timestamp, split))) FILTER (split = 'train') OVER (), 1e-9
       ), 1e-9), 1)
FROM used
WHERE EXISTS (SELECT 1 FROM used WHERE split = 'train')
