-- uses: current_cells
SELECT *
FROM current_cells
LEFT JOIN (SELECT DISTINCT codenumber, component, group_id FROM group_master) USING (codenumber)
