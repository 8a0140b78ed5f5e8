-- uses: rate_predictions
SELECT row_id, override_row_id, system_key, soi, soi_description, soi_status, av_comment,
       override AS actual_ar, COLUMNS('_mth$')
FROM rate_predictions
WHERE target = 13
