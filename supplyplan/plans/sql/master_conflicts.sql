WITH checks (issue, key_value, counted, row_id) AS (
    SELECT 'material_groups', codenumber, group_id, row_id FROM group_master
    UNION ALL SELECT 'material_components', codenumber, component, row_id FROM group_master
    UNION ALL SELECT 'component_groups', component, group_id, row_id FROM group_master
    UNION ALL SELECT 'component_materials', component, codenumber, row_id FROM group_master
    UNION ALL SELECT 'component_statuses', component, component_status, row_id FROM group_master
    UNION ALL SELECT 'group_descriptions', group_id, group_description, row_id FROM group_master
    UNION ALL SELECT 'group_statuses', group_id, group_status, row_id FROM group_master
    UNION ALL SELECT 'soi_statuses', soi, soi_status, row_id FROM group_master
)
SELECT issue, key_value, count(DISTINCT counted) AS variants,
       arg_min(counted, row_id) AS first_seen, arg_max(counted, row_id) AS last_seen
FROM checks
WHERE key_value IS NOT NULL AND counted IS NOT NULL
GROUP BY ALL
HAVING variants > 1
