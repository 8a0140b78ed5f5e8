-- uses: horizon_from_week
WITH sums AS (
    SELECT component, supplier, etd, coalesce(sum(qty) FILTER (kind = 'requested'), 0) AS requested_qty,
           coalesce(sum(qty) FILTER (kind = 'confirmed'), 0) AS confirmed_qty
    FROM horizon_from_week
    WHERE grid_date = DATE '2024-10-14' AND component IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(requested_qty - confirmed_qty) OVER (PARTITION BY component, supplier ORDER BY etd) AS running_gap
FROM sums
