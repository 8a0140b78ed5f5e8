SELECT DISTINCT group_id, component, codenumber, group_description, group_status
FROM group_master
WHERE group_id IS NOT NULL
