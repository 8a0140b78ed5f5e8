SELECT line_id, 'status' AS field_name, status AS bad_value, group_id, component, supplier
FROM shipment_ledger
WHERE kind = 'confirmed' AND status NOT IN ('', 'Shipped', 'Open_WH', 'Delivered', 'Other')
UNION ALL
SELECT line_id, 'in_sap', in_sap, group_id, component, supplier
FROM shipment_ledger
WHERE kind = 'confirmed' AND in_sap NOT IN ('', 'True', 'False')
