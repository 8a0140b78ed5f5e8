-- uses: purchase_orders
WITH records AS (
    SELECT DISTINCT vendor_name, 1 AS line_no,
           ['CCN', 'MAS_LOC', 'REQUEST_DIV', 'PLACED_DATE', 'REQUESTOR', 'VENDOR', 'PUR_LOC', 'PR_ITEM',
            'PR_REVISION', 'REQD_DATE', 'ORDER_QTY', 'FJ_SEIBAN', 'DELIVERY', 'INSPECTION',
            'APPLY_SEC_CODE'] AS fields
    FROM purchase_orders
    UNION ALL
    SELECT vendor_name, 1 + row_number() OVER (PARTITION BY vendor_name ORDER BY row_id),
           [ccn, mas_loc, request_div, placed_date, requestor, vendor, pur_loc, pr_item, pr_revision,
            reqd_date, order_qty::VARCHAR, fj_seiban, delivery, inspection, apply_sec_code]
    FROM purchase_orders
)
SELECT vendor_name, line_no,
       array_to_string(['"' || replace(coalesce(f, ''), '"', '""') || '"' FOR f IN fields], ',') AS line_text
FROM records
