-- uses: group_balances, dos_soi, bom_matrix
WITH months AS (
    SELECT row_id, generate_subscripts(cells, 1) AS column_no, unnest(cells, recursive := true)
    FROM (SELECT row_id, [c FOR c IN cells IF contains(c.heading, '[')] AS cells FROM soi_forecast)
), sheet_cells AS (
    SELECT 'Groups_balances' AS sheet_name, NULL AS group_id, (week_start - DATE '2024-10-14') // 7 + 1 AS column_no,
           week_label AS heading, balance AS val
    FROM group_balances
    UNION ALL
    SELECT 'DoS_SOI', NULL, headed.column_no, headed.heading, IF(isnan(val), NULL, val)
    FROM dos_soi
    CROSS JOIN (SELECT column_no, arg_min(heading, row_id) AS heading FROM months GROUP BY ALL) AS headed
    LEFT JOIN months ON months.row_id = dos_soi.row_id AND months.column_no = headed.column_no
    UNION ALL
    SELECT 'BOM', group_id, column_no, component_status || '/' || codenumber, usage_qty FROM bom_matrix
)
SELECT sheet_name, group_id, column_no, heading, count(*) AS row_count, count(*) FILTER (val <> 0) AS nonzero_cells,
       coalesce(sum(val), 0) AS column_total
FROM sheet_cells
GROUP BY ALL
