-- uses: current_vendor_codes
SELECT row_id, vendor AS vendor_name, 'C100' AS ccn, 'M01' AS mas_loc, 'D20' AS request_div,
       '2024/10/16' AS placed_date, requestor, '000' || vendor_code AS vendor, 'P01' AS pur_loc, pr_item,
       ' ' AS pr_revision, strftime(reqd_date, '%Y/%m/%d') AS reqd_date, order_qty, ' ' AS fj_seiban,
       'DOCK1' AS delivery, 'N' AS inspection, ' ' AS apply_sec_code
FROM po_lines JOIN current_vendor_codes USING (vendor)
WHERE vendor_code IS NOT NULL
