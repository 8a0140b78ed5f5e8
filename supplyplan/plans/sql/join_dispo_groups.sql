-- uses: current_cells, distinct_dimensions
SELECT current_cells.*, group_id, group_description
FROM current_cells LEFT JOIN distinct_dimensions USING (codenumber)
