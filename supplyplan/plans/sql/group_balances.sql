-- uses: scenario_balances
SELECT group_id, group_description, scenario, week_start,
       'W' || week(week_start) || '.' || isoyear(week_start) AS week_label, balance, negative_balance
FROM scenario_balances
JOIN (SELECT DISTINCT group_id, group_description FROM group_master) USING (group_id)
WHERE counting = 'listed'
