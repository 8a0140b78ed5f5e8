SELECT * EXCLUDE (cells, mark)
FROM supplier_grid
JOIN (VALUES ('confirmed', ': C'), ('requested', ':B')) AS kinds (kind, mark) ON contains(row_tag, mark)
WHERE factory = 'CZ'
