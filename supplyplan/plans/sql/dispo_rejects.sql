-- uses: export_cells
SELECT row_id, cell_no, export_date, codenumber, figure, heading, val,
       IF(week_start IS NULL, 'bad_heading', 'bad_quantity') AS reason
FROM export_cells
WHERE week_start IS NULL OR qty IS NULL
