SELECT DISTINCT group_id, codenumber
FROM group_master
WHERE group_id IS NOT NULL AND codenumber IS NOT NULL
