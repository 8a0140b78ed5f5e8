-- uses: overview_bom
WITH matrix_rows AS (
    SELECT DISTINCT group_id, soi_status, soi,
           dense_rank() OVER (PARTITION BY group_id ORDER BY soi_status, soi) AS row_no
    FROM overview_bom
), matrix_columns AS (
    SELECT DISTINCT group_id, component_status, codenumber,
           dense_rank() OVER (PARTITION BY group_id ORDER BY component_status, codenumber) AS column_no
    FROM overview_bom
)
SELECT group_id, row_no, column_no, soi_status, soi, component_status, codenumber,
       coalesce(usage_qty, 0) AS usage_qty
FROM matrix_rows
JOIN matrix_columns USING (group_id)
LEFT JOIN overview_bom USING (group_id, soi_status, soi, component_status, codenumber)
