-- uses: purchase_orders
SELECT purchase_orders.* REPLACE (strftime(entered_at, '%Y/%m/%d') AS placed_date)
FROM purchase_orders JOIN po_lines USING (row_id)
