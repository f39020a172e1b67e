-- uses: scored_forecasts
WITH cases AS (
    SELECT *, round_even(predicted_aqi, 0) >= lowest AS warned, actual_aqi >= lowest AS came,
           current_aqi < lowest AS new
    FROM (SELECT *, unnest(['warning', 'serious', 'critical']) AS severity, unnest([101, 151, 201]) AS lowest
          FROM scored_forecasts)
)
SELECT city_name, model_name, horizon_hours, severity, count(*) AS n,
       count(*) FILTER (warned AND came) AS hits,
       count(*) FILTER (came AND NOT warned) AS misses,
       count(*) FILTER (warned AND NOT came) AS false_alarms,
       hits / nullif(hits + misses, 0) AS hit_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio,
       count(*) FILTER (came AND new) AS onsets,
       count(*) FILTER (came AND new AND warned) AS onsets_caught
FROM cases
GROUP BY city_name, model_name, horizon_hours, severity
