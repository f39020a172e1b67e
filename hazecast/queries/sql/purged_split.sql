-- uses: city_splits
SELECT city_name, timestamp, split, test_start FROM city_splits WHERE horizon_hours = 72
