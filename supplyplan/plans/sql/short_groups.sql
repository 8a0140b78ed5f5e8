-- uses: forecast_balances
SELECT group_id, min(week_start) AS first_short_week
FROM forecast_balances
WHERE balance < 0 AND week_no <= 19
GROUP BY ALL
