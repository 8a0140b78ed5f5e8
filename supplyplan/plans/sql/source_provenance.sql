SELECT DISTINCT source_file FROM supplier_grid WHERE grid_date = DATE '2024-10-14'
