-- uses: stored_cells
SELECT city_name, a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n_pairs,
       CASE WHEN min(a.value + 0 * b.value) < max(a.value + 0 * b.value)
             AND min(b.value + 0 * a.value) < max(b.value + 0 * a.value)
            THEN corr(a.value, b.value) END AS correlation
FROM stored_cells a JOIN stored_cells b USING (city_name, timestamp)
WHERE 'aqi_change_rate' NOT IN (a.column_name, b.column_name)
GROUP BY ALL
