SELECT * EXCLUDE (heading, val), try_cast(heading AS DATE) AS etd, val AS qty
FROM (SELECT * EXCLUDE (cells), unnest(cells, recursive := true) FROM supplier_grid)
WHERE regexp_full_match(heading, '\d{4}-\d\d-\d\d') AND etd IS NOT NULL AND NOT isnan(val)
