SELECT line_id, codenumber, shipment_ledger.* EXCLUDE (line_id, kind)
FROM shipment_ledger
LEFT JOIN (SELECT DISTINCT component, codenumber FROM group_master) USING (component)
WHERE kind = 'confirmed' AND group_id IN (SELECT group_id FROM group_master)
