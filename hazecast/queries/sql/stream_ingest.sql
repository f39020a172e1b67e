-- uses: hourly_ingest
SELECT * FROM hourly_ingest
