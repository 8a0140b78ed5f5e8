-- uses: horizon_from_week
WITH sums AS (
    SELECT component, supplier, etd,
           coalesce(sum(qty) FILTER (grid_date = DATE '2024-10-07'), 0) AS previous_qty,
           coalesce(sum(qty) FILTER (grid_date = DATE '2024-10-14'), 0) AS current_qty
    FROM horizon_from_week
    WHERE kind = 'confirmed' AND component IS NOT NULL AND etd <= DATE '2025-04-21'
    GROUP BY ALL
)
SELECT *, CASE WHEN previous_qty = 0 THEN 'added' WHEN current_qty = 0 THEN 'withdrawn'
               WHEN current_qty > previous_qty THEN 'raised' ELSE 'cut' END AS change_type
FROM sums
WHERE previous_qty <> current_qty
