WITH departures AS (
    SELECT line_id, supplier, edited_at AS shipped_at
    FROM ledger_edits
    WHERE NOT is_deleted AND status = 'Shipped'
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY edited_at, edit_id) = 1
), paired AS (
    SELECT *, (
        SELECT min(edited_at) FROM ledger_edits
        WHERE line_id = departures.line_id AND NOT is_deleted AND status = 'Delivered' AND edited_at >= shipped_at
    ) AS delivered_at
    FROM departures
)
SELECT *, date_sub('second', shipped_at, delivered_at) AS transit_seconds FROM paired
