-- uses: forecast_balances
WITH demands AS (
    SELECT group_id, week_start, gross_demand AS wanted,
           sum(gross_demand) OVER (PARTITION BY group_id ORDER BY week_no) AS wanted_so_far
    FROM forecast_balances
    WHERE gross_demand > 0
), sources AS (
    SELECT *, sum(given) OVER (PARTITION BY group_id ORDER BY etd NULLS FIRST, line_id) AS given_so_far
    FROM (
        SELECT group_id, 'shipment' AS source_type, line_id, etd, qty AS given
        FROM shipment_ledger
        WHERE kind = 'confirmed' AND etd BETWEEN DATE '2024-10-14' AND DATE '2025-04-13'
        UNION ALL
        SELECT group_id, 'stock', NULL, NULL, stock FROM forecast_balances WHERE week_no = 1
    )
    WHERE given > 0 AND NOT isnan(given)
), pegs AS (
    SELECT group_id, week_start AS demand_week, source_type, line_id,
           least(wanted_so_far, given_so_far) - greatest(wanted_so_far - wanted, given_so_far - given) AS qty,
           CASE WHEN etd < week_start THEN 0 ELSE (etd - week_start) // 7 END::INT AS weeks_late
    FROM demands JOIN sources USING (group_id)
    UNION ALL
    SELECT group_id, week_start, 'uncovered', NULL, least(wanted, wanted_so_far - coalesce(supply, 0)), NULL
    FROM demands LEFT JOIN (SELECT group_id, sum(given) AS supply FROM sources GROUP BY ALL) USING (group_id)
)
SELECT * FROM pegs WHERE qty > 0
