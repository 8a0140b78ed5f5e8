-- uses: rate_statistics
SELECT row_id, system_key, soi, COLUMNS('_mth$') FROM rate_statistics WHERE target = 13
