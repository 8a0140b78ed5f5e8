-- uses: export_cells
SELECT row_id, cell_no, export_date, replace(codenumber, '''', '') AS codenumber,
       replace(figure, '''', '') AS figure, week_start, qty
FROM export_cells
WHERE week_start IS NOT NULL AND qty IS NOT NULL
