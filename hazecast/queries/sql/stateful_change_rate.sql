-- uses: stream_change_rate
SELECT * FROM stream_change_rate
