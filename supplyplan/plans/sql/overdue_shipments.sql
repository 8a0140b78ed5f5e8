WITH late AS (
    SELECT *, 'not_shipped' AS reason, etd AS due_date
    FROM shipment_ledger
    WHERE (status IS NULL OR status = '') AND etd < DATE '2024-10-14'
    UNION ALL
    SELECT *, 'not_arrived', eta FROM shipment_ledger WHERE status = 'Shipped' AND eta < DATE '2024-10-16'
)
SELECT line_id, supplier, group_id, component, qty, reason, due_date,
       (DATE '2024-10-16' - due_date)::INT AS days_overdue,
       row_number() OVER (PARTITION BY supplier ORDER BY due_date, qty DESC, line_id) AS chase_rank
FROM late
WHERE kind = 'confirmed' AND qty > 0 AND NOT isnan(qty)
