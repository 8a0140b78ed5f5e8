-- uses: forecast_check
WITH deviations AS (SELECT *, round(actual_ar - average_3_mth, 6) AS deviation FROM forecast_check)
SELECT system_key,
       row_number() OVER (
           PARTITION BY system_key ORDER BY abs(deviation) DESC, row_id, override_row_id
       )::INT AS deviation_rank,
       soi, row_id, override_row_id, actual_ar, average_3_mth, deviation
FROM deviations
WHERE deviation <> 0
QUALIFY deviation_rank <= 5
