-- uses: forecast_balances
WITH weeks AS (
    SELECT group_id, supplier, week_start, balance, sum(qty) AS supplied_qty,
           balance - coalesce(sum(qty) FILTER (etd < week_start + 7), 0) AS alone
    FROM forecast_balances JOIN shipment_ledger USING (group_id)
    WHERE week_no <= 19 AND kind = 'confirmed' AND supplier IS NOT NULL AND NOT isnan(qty)
      AND etd BETWEEN DATE '2024-10-14' AND DATE '2025-02-23'
    GROUP BY group_id, supplier, week_start, balance
)
SELECT group_id, supplier, max(supplied_qty) AS supplied_qty, count(*) OVER (PARTITION BY group_id) AS suppliers,
       min(balance) AS lowest_balance, min(alone) AS lowest_without,
       min(week_start) FILTER (alone < 0) AS short_week_without,
       min(balance) >= 0 AND min(alone) < 0 AS is_critical
FROM weeks
GROUP BY group_id, supplier
