-- uses: supervised_rows
SELECT * EXCLUDE (horizon_hours) FROM supervised_rows WHERE horizon_hours = 72
