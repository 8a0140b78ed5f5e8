WITH unmapped (source_table, key_value) AS (
    SELECT 'dispo_export', codenumber
    FROM (SELECT replace(codenumber, '''', '') AS codenumber FROM dispo_export)
    ANTI JOIN group_master USING (codenumber)
    UNION ALL SELECT 'po_lines', pr_item FROM po_lines ANTI JOIN group_master ON pr_item = codenumber
    UNION ALL SELECT 'supplier_grid', component FROM supplier_grid ANTI JOIN group_master USING (component)
    UNION ALL SELECT 'shipment_ledger', group_id FROM shipment_ledger ANTI JOIN group_master USING (group_id)
    UNION ALL SELECT 'soi_forecast', soi FROM soi_forecast ANTI JOIN group_master USING (soi)
    UNION ALL SELECT 'attach_export', soi FROM attach_export ANTI JOIN group_master USING (soi)
)
SELECT *, count(*) AS row_count FROM unmapped WHERE key_value IS NOT NULL GROUP BY ALL
