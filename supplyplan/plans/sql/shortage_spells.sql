-- uses: scenario_balances
WITH short AS (
    SELECT *, week_no - row_number() OVER (PARTITION BY group_id, scenario ORDER BY week_no) AS run
    FROM scenario_balances
    WHERE counting = 'listed' AND balance < 0
)
SELECT group_id, scenario, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INT AS weeks_short, min(balance) AS lowest_balance,
       first(week_start ORDER BY balance, week_start) AS lowest_week,
       CASE WHEN max(week_no) < 26 THEN max(week_start) + 7 END AS recovery_week
FROM short
GROUP BY group_id, scenario, run
