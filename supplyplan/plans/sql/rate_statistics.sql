-- Each observed row's statistics ahead of the months April 2024 (target 7) to October 2024 (13).
-- uses: rate_series
WITH targets AS (
    SELECT *, rates[target - 3:target - 1] AS last_3, rates[target - 6:target - 1] AS last_6
    FROM (SELECT *, unnest(range(7, 14)) AS target FROM rate_series WHERE measure_name = 'Attach Rate As Is')
)
SELECT * EXCLUDE (measure_name, rates, last_3, last_6), rates[target] AS outcome,
       list_reduce(last_3, lambda a, b: a + b) / 3 AS average_3_mth,
       list_reduce(last_6, lambda a, b: a + b) / 6 AS average_6_mth,
       list_sort(last_3)[2] AS median_3_mth,
       (list_sort(last_6)[3] + list_sort(last_6)[4]) / 2 AS median_6_mth,
       list_min([[-len([y FOR y IN last_3 IF y = x]), x] FOR x IN last_3])[2] AS mode_3_mth,
       list_min([[-len([y FOR y IN last_6 IF y = x]), x] FOR x IN last_6])[2] AS mode_6_mth
FROM targets
