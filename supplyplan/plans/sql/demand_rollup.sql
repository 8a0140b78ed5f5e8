-- uses: current_cells
WITH cells AS (
    SELECT current_cells.*, vendor_name, purchasing_group,
           unnest(['vendor_and_group', 'vendor', 'purchasing_group', 'total']) AS grain
    FROM current_cells JOIN dispo_export USING (row_id)
)
SELECT grain, date_trunc('month', week_start)::DATE AS month_start,
       IF(grain IN ('vendor_and_group', 'vendor'), vendor_name, NULL) AS vendor_name,
       IF(grain IN ('vendor_and_group', 'purchasing_group'), purchasing_group, NULL) AS purchasing_group,
       sum(IF(figure = 'Supply LP', 0, qty))::BIGINT AS gross_demand,
       sum(IF(figure = 'Supply LP', qty, 0))::BIGINT AS receipts, count(DISTINCT codenumber) AS materials
FROM cells
WHERE figure IN ('NetForecast', 'CustOrders RDD', 'Supply LP')
GROUP BY ALL
