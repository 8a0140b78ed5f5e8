-- uses: group_flows
WITH changes AS (
    SELECT *, 'Forecast_confirmed' AS scenario, confirmed - gross_demand AS net FROM group_flows
    UNION ALL SELECT *, 'Forecast_requested', requested - gross_demand FROM group_flows
    UNION ALL SELECT *, 'Orders_CDD_confirmed', confirmed - orders_cdd FROM group_flows
    UNION ALL SELECT *, 'Orders_RDD_confirmed', confirmed - orders_rdd FROM group_flows
    UNION ALL SELECT *, 'Healthy_stock_forecast', NULL FROM group_flows
), running AS (
    SELECT *, sum(net + IF(week_no = 1, stock, 0))
              OVER (PARTITION BY counting, group_id, scenario ORDER BY week_no) AS balance
    FROM changes
)
SELECT *, coalesce(min(balance) FILTER (week_no <= 19)
                   OVER (PARTITION BY counting, group_id, scenario) < 0, false) AS negative_balance
FROM running
