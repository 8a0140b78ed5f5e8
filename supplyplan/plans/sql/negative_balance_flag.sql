-- uses: scenario_balances
SELECT group_id, scenario, negative_balance
FROM scenario_balances
WHERE counting = 'listed' AND week_no = 1 AND scenario <> 'Healthy_stock_forecast'
