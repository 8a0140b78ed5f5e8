-- uses: rate_predictions
WITH errors AS (
    SELECT system_key, predictor, count(*) AS cases, avg(abs(prediction - outcome)) AS mean_abs,
           sqrt(avg((prediction - outcome) ** 2)) AS rms
    FROM (
        UNPIVOT rate_predictions
        ON override, average_3_mth, average_6_mth, median_3_mth, median_6_mth, mode_3_mth, mode_6_mth
        INTO NAME predictor VALUE prediction
    )
    WHERE target < 13
    GROUP BY ALL
)
SELECT system_key, predictor, cases, IF(mean_abs < 1e-12, 0, mean_abs) AS mean_abs_error,
       IF(rms < 1e-12, 0, rms) AS rms_error
FROM errors
