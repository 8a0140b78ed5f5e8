-- uses: forecast_balances
SELECT group_id, week_start, stock, gross_demand, confirmed, balance FROM forecast_balances
