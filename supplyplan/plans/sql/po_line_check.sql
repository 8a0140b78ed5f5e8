-- uses: current_vendor_codes
WITH lines AS (
    SELECT po_lines.*, codes.vendor AS listed_vendor, vendor_code,
           min(row_id) OVER (PARTITION BY requestor, po_lines.vendor, pr_item, reqd_date, order_qty) AS first_equal
    FROM po_lines LEFT JOIN current_vendor_codes AS codes ON codes.vendor = po_lines.vendor
), problems AS (
    SELECT *, 'no_vendor' AS problem FROM lines WHERE vendor IS NULL
    UNION ALL SELECT *, 'unknown_vendor' FROM lines WHERE vendor IS NOT NULL AND listed_vendor IS NULL
    UNION ALL SELECT *, 'no_code' FROM lines WHERE listed_vendor IS NOT NULL AND vendor_code IS NULL
    UNION ALL SELECT *, 'no_item' FROM lines WHERE pr_item IS NULL
    UNION ALL SELECT *, 'no_date' FROM lines WHERE reqd_date IS NULL
    UNION ALL SELECT *, 'bad_quantity' FROM lines WHERE order_qty IS NULL OR order_qty <= 0
    UNION ALL SELECT *, 'repeated' FROM lines WHERE first_equal < row_id
)
SELECT row_id, problem, vendor, pr_item, IF(problem = 'repeated', first_equal, NULL) AS first_row_id
FROM problems
