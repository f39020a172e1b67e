-- uses: on_hour_rows, index_scale
WITH contributions AS (
    SELECT city_name, pollutant, c,
           slot + unnest(range(CASE WHEN pollutant LIKE 'pm%' THEN 24 WHEN pollutant IN ('o3', 'co') THEN 8 ELSE 1 END))
               AS slot
    FROM (UNPIVOT on_hour_rows ON co, no2, o3, so2, pm2_5, pm10 INTO NAME pollutant VALUE c)
    WHERE NOT isnan(c)
), scored AS (
    SELECT city_name, slot, max(s.sub_index) AS averaged_aqi,
           first(s.pollutant ORDER BY s.sub_index DESC, s.tie_order) AS averaged_dominant
    FROM (SELECT city_name, slot, pollutant, round(avg(c), 6) AS c FROM contributions GROUP BY ALL) r
    JOIN index_scale u ON u.pollutant = r.pollutant AND u.step = 0
    JOIN index_scale s ON s.pollutant = r.pollutant
        AND s.step = floor(least(greatest(c * u.volume / u.mass / u.divisor, 0), u.top) * u.steps)
    GROUP BY ALL
)
SELECT city_name, timestamp, averaged_aqi, averaged_dominant, aqi AS hourly_aqi, aqi - averaged_aqi AS difference
FROM on_hour_rows LEFT JOIN scored USING (city_name, slot)
