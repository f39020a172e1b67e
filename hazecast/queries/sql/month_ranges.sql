WITH days AS (
    SELECT request_id, city_name,
           unnest(generate_series(
               greatest(start_date, DATE '2020-11-27'),
               coalesce(end_date, (requested_at AT TIME ZONE 'UTC')::DATE),
               INTERVAL 1 DAY
           ))::DATE AS day
    FROM backfill_requests
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY min(day))::INT AS chunk_no, city_name,
       min(day) AS chunk_start, max(day) AS chunk_end,
       epoch(min(day))::BIGINT AS start_epoch, epoch(max(day))::BIGINT + 86399 AS end_epoch
FROM days
GROUP BY request_id, city_name, date_trunc('month', day)
