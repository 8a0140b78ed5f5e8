SELECT DISTINCT group_id FROM group_master WHERE group_id IS NOT NULL
