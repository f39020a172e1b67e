-- uses: read_pollution_history, index_scale
SELECT fetch_id, entry_no, r.pollutant, unit, c * volume / mass / divisor AS converted, truncated
FROM (UNPIVOT read_pollution_history ON co, no2, o3, so2, pm2_5, pm10 INTO NAME pollutant VALUE c) r
JOIN (SELECT * EXCLUDE (step, truncated) FROM index_scale WHERE step = 0) USING (pollutant)
JOIN (SELECT pollutant, step, truncated FROM index_scale) s ON s.pollutant = r.pollutant
    AND step = floor(least(greatest(c * volume / mass / divisor, 0), top) * steps)
