SELECT edited_at::DATE AS edit_date, supplier, count(*) AS edits, count(*) FILTER (is_deleted) AS deletions,
       count(*) FILTER (received_at > edited_at + INTERVAL 1 HOUR) AS late_edits,
       count(*) FILTER (
           kind = 'confirmed' AND NOT is_deleted
           AND (status NOT IN ('', 'Shipped', 'Open_WH', 'Delivered', 'Other') OR in_sap NOT IN ('', 'True', 'False'))
       ) AS invalid_edits
FROM (SELECT DISTINCT ON (edit_id) * FROM ledger_edits)
GROUP BY ALL
