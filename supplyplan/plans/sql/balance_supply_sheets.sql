-- uses: lookup_codenumber
SELECT shipment_ledger.*, 'W' || week(etd) || '.' || year(etd) AS etd_week,
       'W' || week(etd) || '.' || isoyear(etd) AS etd_iso_week, codenumber
FROM shipment_ledger LEFT JOIN lookup_codenumber USING (component)
