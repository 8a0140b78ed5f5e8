-- uses: overview_bom, overview_dispo, overview_supply
WITH entries AS (
    SELECT group_id, group_description, group_status, min(row_id) AS first_row_id
    FROM group_master
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_row_id) AS list_no, *,
       (SELECT count(*) FROM overview_bom WHERE group_id = entries.group_id) AS bom_rows,
       (SELECT count(*) FROM overview_dispo WHERE group_id = entries.group_id) AS dispo_rows,
       (SELECT count(*) FROM overview_supply WHERE group_id = entries.group_id) AS supply_rows
FROM entries
