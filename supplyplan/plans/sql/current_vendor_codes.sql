SELECT vendor, vendor_code FROM vendor_codes
QUALIFY row_number() OVER (PARTITION BY vendor ORDER BY row_id DESC) = 1
