-- uses: material_flows
WITH running AS (
    SELECT *, sum(opening - demand) OVER weeks AS bare, sum(opening - demand + received) OVER weeks AS supplied
    FROM material_flows
    WINDOW weeks AS (PARTITION BY codenumber ORDER BY week_no)
)
SELECT codenumber, sum(opening)::BIGINT AS opening_stock, sum(demand)::BIGINT AS gross_demand,
       sum(received)::BIGINT AS receipts, min(week_start) FILTER (bare < 0) AS runout_week,
       min(week_start) FILTER (supplied < 0) AS runout_week_with_receipts
FROM running
GROUP BY ALL
