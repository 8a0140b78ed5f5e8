-- uses: current_cells
WITH counted AS (
    SELECT * FROM current_cells
    JOIN (SELECT DISTINCT component, codenumber FROM group_master) USING (codenumber)
    WHERE component IS NOT NULL
), stocks AS (
    SELECT component, sum(qty)::BIGINT AS stock
    FROM counted
    WHERE figure = 'Stock' AND week_start = DATE '2024-10-14'
    GROUP BY ALL
)
SELECT component, week_start, stock, sum(qty)::BIGINT AS gross_demand
FROM counted LEFT JOIN stocks USING (component)
WHERE figure IN ('NetForecast', 'CustOrders RDD')
GROUP BY ALL
