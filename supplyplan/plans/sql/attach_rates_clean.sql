WITH cells AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells, recursive := true)
    FROM attach_export
    WHERE NOT contains(system_name, ' CS')
), months AS (
    SELECT DISTINCT first_day::DATE AS month_start,
           strftime(first_day, '%b-FY') || printf(digits, year(first_day - INTERVAL 3 MONTH) - 2000) AS month_label
    FROM range(DATE '2000-04-01', DATE '2100-04-01', INTERVAL 1 MONTH) AS firsts (first_day),
         unnest(['%d', '%02d']) AS spellings (digits)
)
SELECT row_id, cell_no, left(replace(system_name, ' ', '_'), 31) AS system_key, system_status, soi,
       soi_description, soi_status, av_comment, measure_name, month_label, month_start,
       IF(val IS NULL OR isnan(val), 0, val) AS rate
FROM cells JOIN months ON month_label = heading[29:-2]
