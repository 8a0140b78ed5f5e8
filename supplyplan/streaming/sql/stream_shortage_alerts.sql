-- uses: forecast_balances, ledger_apply_edits
WITH supply AS (
    SELECT group_id, date_trunc('week', etd)::DATE AS week_start, sum(qty) AS qty
    FROM ledger_apply_edits
    WHERE kind = 'confirmed' AND NOT isnan(qty)
    GROUP BY ALL
), series AS (
    SELECT *, sum(IF(week_no = 1, stock, 0) + coalesce(qty, 0) - gross_demand)
              OVER (PARTITION BY group_id ORDER BY week_no) AS edited
    FROM forecast_balances LEFT JOIN supply USING (group_id, week_start)
    WHERE week_no <= 19
)
SELECT group_id, min(edited) AS lowest_balance, min(week_start) FILTER (edited < 0) AS first_short_week,
       min(edited) < 0 AS is_short, min(balance) < 0 AS was_short
FROM series
GROUP BY ALL
