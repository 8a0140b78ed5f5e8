WITH winners AS (
    SELECT * FROM ledger_edits
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_edit_id FROM shipment_ledger ANTI JOIN winners USING (line_id)
UNION ALL
SELECT * EXCLUDE (edit_id, edited_at, received_at, is_deleted), edit_id FROM winners WHERE NOT is_deleted
