-- uses: scenario_balances
SELECT group_id, scenario, week_start, once.balance, usual.balance - once.balance AS distortion,
       once.negative_balance
FROM scenario_balances AS once JOIN scenario_balances AS usual USING (group_id, scenario, week_start)
WHERE once.counting = 'once' AND usual.counting = 'listed' AND scenario <> 'Healthy_stock_forecast'
