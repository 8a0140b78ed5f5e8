-- uses: ledger_apply_edits
WITH outcomes AS (
    SELECT due.supplier, later.line_id IS NULL AS deleted, later.etd - due.etd AS delay,
           IF(isnan(later.qty), NULL, later.qty - due.qty) AS growth,
           later.status IN ('Shipped', 'Open_WH', 'Delivered') AS shipped
    FROM shipment_ledger AS due LEFT JOIN ledger_apply_edits AS later ON later.line_id = due.line_id
    WHERE due.kind = 'confirmed' AND due.supplier IS NOT NULL AND due.qty > 0 AND NOT isnan(due.qty)
      AND due.etd BETWEEN DATE '2024-10-14' AND DATE '2024-12-22'
)
SELECT supplier, count(*) AS due_lines, count(*) FILTER (deleted) AS deleted_lines,
       count(*) FILTER (delay > 0) AS postponed_lines, count(*) FILTER (growth < 0) AS cut_lines,
       count(*) FILTER (shipped) AS shipped_lines,
       count(*) FILTER (shipped AND delay <= 0 AND growth >= 0) AS kept_lines,
       kept_lines / due_lines AS kept_share
FROM outcomes
GROUP BY supplier
