-- uses: current_cells, group_materials, known_groups, horizon_weeks
WITH scheduled AS (
    SELECT group_id, week_start, sum(qty) AS receipts
    FROM current_cells JOIN group_materials USING (codenumber)
    WHERE figure = 'Supply LP'
    GROUP BY ALL
), booked AS (
    SELECT group_id, date_trunc('week', coalesce(eta, etd))::DATE AS week_start, sum(qty) AS shipped
    FROM shipment_ledger
    WHERE kind = 'confirmed' AND in_sap = 'True' AND status IS DISTINCT FROM 'Delivered' AND NOT isnan(qty)
    GROUP BY ALL
)
SELECT group_id, week_start, coalesce(receipts, 0)::BIGINT AS system_qty, coalesce(shipped, 0) AS ledger_qty,
       system_qty - ledger_qty AS difference
FROM (SELECT * FROM known_groups, horizon_weeks)
LEFT JOIN scheduled USING (group_id, week_start)
LEFT JOIN booked USING (group_id, week_start)
WHERE difference <> 0
