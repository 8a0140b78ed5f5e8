-- Every cell of the export's rows that are not blank; week_start and qty are null if unreadable.
WITH cells AS (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells, recursive := true)
    FROM dispo_export
    WHERE codenumber IS NOT NULL OR figure IS NOT NULL
       OR len(list_filter(cells, lambda c: c.val IS NOT NULL)) > 0
), weeks AS (
    SELECT monday::DATE AS week_start, 'W' || week(monday) || '.' || isoyear(monday) AS label
    FROM range(DATE '1900-01-01', DATE '2200-01-01', INTERVAL 7 DAY) AS mondays (monday)
), texts AS (
    SELECT *, trim(replace(coalesce(val, ''), '''', ''), ' ') AS digits FROM cells
)
SELECT texts.*, week_start,
       CASE WHEN digits = '' THEN 0
            WHEN regexp_full_match(digits, '[+-]?[0-9]{1,12}(\.[0-9]+)?')
            THEN split_part(digits, '.', 1)::BIGINT END AS qty
FROM texts LEFT JOIN weeks ON label = heading
