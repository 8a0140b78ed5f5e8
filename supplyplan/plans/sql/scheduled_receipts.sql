-- uses: join_dispo_groups
SELECT row_id, codenumber, group_id, group_description, week_start AS eta_week, qty
FROM join_dispo_groups
WHERE figure = 'Supply LP' AND qty <> 0
