-- uses: horizon_targets
SELECT city_name, epoch_us(timestamp) % 3600000000 = 0 AS on_hour, count(*) AS n_rows,
       count(target_24) AS labelled_24, count(target_48) AS labelled_48, count(target_72) AS labelled_72
FROM horizon_targets
GROUP BY ALL
