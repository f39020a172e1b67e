-- uses: convert_units
SELECT fetch_id, entry_no, pollutant, sub_index FROM convert_units JOIN index_scale USING (pollutant, truncated)
