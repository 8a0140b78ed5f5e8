-- uses: bom_matrix, overview_dispo, overview_supply
WITH sheet_weeks AS (
    SELECT week_start, row_number() OVER (ORDER BY week_start) AS column_no
    FROM (SELECT DISTINCT week_start FROM overview_dispo)
)
SELECT group_id, 'bom' AS block, row_no AS line_no, column_no, soi AS item, soi_status AS detail,
       NULL::BIGINT AS source_id, component_status || '/' || codenumber AS heading, usage_qty AS qty
FROM bom_matrix
UNION ALL
SELECT group_id, 'figures', line_no, column_no, codenumber, figure, row_id,
       'W' || week(sheet_weeks.week_start) || '.' || isoyear(sheet_weeks.week_start),
       sum(IF(overview_dispo.week_start = sheet_weeks.week_start, qty, 0))::DOUBLE
FROM overview_dispo, sheet_weeks
WHERE group_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT group_id, 'supply', row_number() OVER (PARTITION BY group_id ORDER BY line_id, codenumber NULLS FIRST), 1,
       codenumber, supplier, line_id, 'QTY', IF(isnan(qty), NULL, qty)
FROM overview_supply
