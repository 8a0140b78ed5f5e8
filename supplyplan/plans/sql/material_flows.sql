-- Every material of the current export with all weeks of the horizon.
-- uses: current_cells, horizon_weeks
WITH materials AS (
    SELECT DISTINCT codenumber FROM current_cells JOIN horizon_weeks USING (week_start) WHERE codenumber IS NOT NULL
)
SELECT codenumber, week_no, week_start,
       coalesce(sum(qty) FILTER (figure = 'Stock' AND week_no = 1), 0) AS opening,
       coalesce(sum(qty) FILTER (figure IN ('NetForecast', 'CustOrders RDD')), 0) AS demand,
       coalesce(sum(qty) FILTER (figure = 'CustOrders RDD'), 0) AS requested,
       coalesce(sum(qty) FILTER (figure = 'CustOrders CDD'), 0) AS confirmed,
       coalesce(sum(qty) FILTER (figure = 'Supply LP'), 0) AS received
FROM (SELECT * FROM materials, horizon_weeks) LEFT JOIN current_cells USING (codenumber, week_start)
GROUP BY codenumber, week_no, week_start
