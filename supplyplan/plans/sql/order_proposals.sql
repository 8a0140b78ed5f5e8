-- uses: forecast_balances, group_lead_times
WITH needs AS (
    SELECT *, greatest(0, -min(balance) OVER (PARTITION BY group_id ORDER BY week_no)) AS need
    FROM forecast_balances
)
SELECT group_id, week_start AS need_week,
       need - lag(need, 1, 0) OVER (PARTITION BY group_id ORDER BY week_no) AS order_qty,
       lead_days, week_start - lead_days AS order_by, order_by < DATE '2024-10-16' AS is_late
FROM needs LEFT JOIN group_lead_times USING (group_id)
QUALIFY order_qty > 0
