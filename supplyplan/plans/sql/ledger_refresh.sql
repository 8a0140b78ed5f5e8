-- uses: supply_ledger
WITH fresh AS (
    SELECT *, to_json([kind, group_id, component, supplier, etd::VARCHAR])::VARCHAR AS shipment FROM supply_ledger
), saved AS (
    SELECT *, to_json([kind, group_id, component, supplier, etd::VARCHAR])::VARCHAR AS shipment FROM shipment_ledger
), matches AS (
    SELECT * FROM saved QUALIFY line_id = max(line_id) OVER (PARTITION BY shipment)
)
SELECT IF(line_id IS NULL, 'new', 'matched') AS origin, line_id AS old_line_id,
       fresh.kind, fresh.group_id, fresh.component, fresh.supplier, fresh.etd, fresh.qty,
       matches.status, matches.shipment_id, matches.comment_text, matches.eta, matches.in_sap
FROM fresh LEFT JOIN matches USING (shipment)
UNION ALL
SELECT 'kept', * EXCLUDE (shipment)
FROM saved
WHERE kind = 'confirmed' AND status IN ('Shipped', 'Open_WH') AND shipment NOT IN (SELECT shipment FROM fresh)
