-- uses: supervised_rows
WITH cuts AS (
    SELECT city_name, horizon_hours, list(timestamp ORDER BY timestamp)[4 * count(*) // 5 + 1] AS test_start
    FROM supervised_rows
    GROUP BY ALL
)
SELECT *, CASE WHEN timestamp >= test_start THEN 'test'
               WHEN timestamp + to_hours(horizon_hours) < test_start THEN 'train'
               ELSE 'purged' END AS split
FROM supervised_rows JOIN cuts USING (city_name, horizon_hours)
