-- Every group and week, with materials counted once per listing and, separately, just once.
-- uses: current_cells, horizon_weeks, distinct_dimensions, group_materials, known_groups
WITH mapping AS (
    SELECT 'listed' AS counting, group_id, codenumber FROM distinct_dimensions
    UNION ALL
    SELECT 'once', group_id, codenumber FROM group_materials
), figures AS (
    SELECT counting, group_id, week_start,
           sum(qty) FILTER (figure = 'Stock') AS stock,
           sum(qty) FILTER (figure IN ('NetForecast', 'CustOrders RDD')) AS gross_demand,
           sum(qty) FILTER (figure = 'CustOrders CDD') AS orders_cdd,
           sum(qty) FILTER (figure = 'CustOrders RDD') AS orders_rdd
    FROM current_cells JOIN mapping USING (codenumber)
    GROUP BY ALL
), supply AS (
    SELECT group_id, date_trunc('week', etd)::DATE AS week_start,
           sum(qty) FILTER (kind = 'confirmed') AS confirmed,
           sum(qty) FILTER (kind = 'requested') AS requested
    FROM shipment_ledger
    WHERE NOT isnan(qty)
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(['listed', 'once']) AS counting FROM known_groups, horizon_weeks
)
SELECT grid.*, coalesce(stock, 0)::BIGINT AS stock, coalesce(gross_demand, 0)::BIGINT AS gross_demand,
       coalesce(orders_cdd, 0)::BIGINT AS orders_cdd, coalesce(orders_rdd, 0)::BIGINT AS orders_rdd,
       coalesce(confirmed, 0) AS confirmed, coalesce(requested, 0) AS requested
FROM grid
LEFT JOIN figures USING (counting, group_id, week_start)
LEFT JOIN supply USING (group_id, week_start)
