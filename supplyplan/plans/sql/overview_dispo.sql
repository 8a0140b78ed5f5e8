-- uses: current_cells, distinct_dimensions
SELECT group_id, group_description,
       CASE WHEN group_id IS NOT NULL THEN dense_rank() OVER (
           PARTITION BY group_id ORDER BY figure, codenumber, row_id, group_description NULLS FIRST
       ) END AS line_no,
       row_id, codenumber, figure, week_start, qty
FROM current_cells
LEFT JOIN (SELECT DISTINCT codenumber, group_id, group_description FROM distinct_dimensions) USING (codenumber)
WHERE figure IN ('Stock', 'CustOrders CDD', 'CustOrders RDD', 'NetForecast', 'Supply LP')
