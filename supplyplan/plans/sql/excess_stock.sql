-- uses: forecast_balances
WITH closing AS (
    SELECT group_id, max(balance) FILTER (week_no = 26) AS closing_balance, min(balance) AS lowest_balance
    FROM forecast_balances
    GROUP BY ALL
), unshipped AS (
    SELECT group_id, sum(qty) AS qty
    FROM shipment_ledger
    WHERE kind = 'confirmed' AND qty > 0 AND NOT isnan(qty) AND (status IS NULL OR status = '')
      AND etd BETWEEN DATE '2024-10-14' AND DATE '2025-04-13'
    GROUP BY ALL
), last_rows AS (
    SELECT * FROM group_master QUALIFY row_id = max(row_id) OVER (PARTITION BY group_id)
)
SELECT closing.*, coalesce(qty, 0) AS open_supply, least(closing_balance, open_supply) AS cancellable_qty,
       group_status IS NOT DISTINCT FROM 'EOL' AS is_eol
FROM closing LEFT JOIN unshipped USING (group_id) JOIN last_rows USING (group_id)
WHERE closing_balance > 0
