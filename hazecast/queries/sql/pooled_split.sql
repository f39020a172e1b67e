-- uses: pooled_splits
SELECT city_name, timestamp, split, test_start FROM pooled_splits WHERE horizon_hours = 72
