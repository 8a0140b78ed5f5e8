-- uses: horizon_from_week
SELECT row_id, source_file, kind, group_id, component, supplier, etd, qty, NULL::VARCHAR AS status,
       NULL::VARCHAR AS shipment_id, NULL::VARCHAR AS comment_text, NULL::DATE AS eta, NULL::VARCHAR AS in_sap
FROM horizon_from_week JOIN (SELECT DISTINCT component, group_id FROM group_master) USING (component)
WHERE grid_date = DATE '2024-10-14'
