-- uses: join_dispo_components
SELECT component, qty AS stock
FROM join_dispo_components
WHERE component IS NOT NULL AND figure = 'Stock' AND week_start = DATE '2024-10-14'
