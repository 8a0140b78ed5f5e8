-- Every sheet row with its rates from October 2023 (entry 1) to October 2024 (entry 13).
-- uses: attach_rates_clean
WITH sheet_rows AS (
    SELECT DISTINCT row_id, system_key, soi, soi_description, soi_status, av_comment, measure_name
    FROM attach_rates_clean
), first_cells AS (
    SELECT row_id, month_start, arg_min(rate, cell_no) AS rate FROM attach_rates_clean GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(DATE '2023-10-01', DATE '2024-11-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM sheet_rows
)
SELECT grid.* EXCLUDE (month_start), list(coalesce(rate, 0) ORDER BY month_start) AS rates
FROM grid LEFT JOIN first_cells USING (row_id, month_start)
GROUP BY ALL
