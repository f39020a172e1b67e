-- uses: lag_rolling_features
-- The 33 features at every grid hour, complete or not.
SELECT city_name, timestamp, hour(timestamp AT TIME ZONE 'UTC')::DOUBLE AS hour,
       (isodow(timestamp AT TIME ZONE 'UTC') - 1)::DOUBLE AS day_of_week,
       * EXCLUDE (city_name, timestamp, is_imputed),
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos, is_imputed
FROM interpolate_limited JOIN lag_rolling_features USING (city_name, timestamp)
