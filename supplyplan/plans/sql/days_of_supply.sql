-- uses: current_cells, group_materials, known_groups, dos_groups
WITH stocks AS (
    SELECT group_id, sum(qty) AS stock
    FROM current_cells JOIN group_materials USING (codenumber)
    WHERE figure = 'Stock' AND week_start = DATE '2024-10-14'
    GROUP BY ALL
)
SELECT group_id, coalesce(stock, 0)::BIGINT AS opening_stock, coalesce(average_5mth, 0) AS monthly_demand,
       CASE WHEN monthly_demand > 0 THEN 30 * opening_stock / monthly_demand END AS days_of_supply
FROM known_groups LEFT JOIN stocks USING (group_id) LEFT JOIN dos_groups USING (group_id)
