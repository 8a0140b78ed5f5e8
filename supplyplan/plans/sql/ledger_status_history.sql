WITH log AS (
    SELECT DISTINCT line_id, edit_id, edited_at, is_deleted, IF(is_deleted, NULL, status) AS status
    FROM ledger_edits
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY edited_at, edit_id) AS place,
           row_number() OVER (PARTITION BY line_id, is_deleted, status ORDER BY edited_at, edit_id) AS alike
    FROM log
), runs AS (
    SELECT line_id, status, is_deleted, min(place) AS place, min(edited_at) AS valid_from, count(*) AS edits
    FROM islands
    GROUP BY line_id, status, is_deleted, islands.place - alike
)
SELECT line_id, (row_number() OVER line)::INT AS spell_no, status, is_deleted, valid_from,
       lead(valid_from) OVER line AS valid_to, edits,
       coalesce(lag(status) OVER line = 'Delivered' AND status IN ('Shipped', 'Open_WH')
                OR lag(status) OVER line = 'Open_WH' AND status = 'Shipped', false) AS moved_back
FROM runs
WINDOW line AS (PARTITION BY line_id ORDER BY place)
