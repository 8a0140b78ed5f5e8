-- uses: group_materials
SELECT DISTINCT near.group_id, far.group_id AS neighbour
FROM group_materials AS near JOIN group_materials AS far USING (codenumber)
