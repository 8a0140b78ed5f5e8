-- uses: scenario_balances
SELECT * FROM scenario_balances WHERE counting = 'listed' AND scenario = 'Forecast_confirmed'
