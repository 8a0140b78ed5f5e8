-- uses: join_dispo_components
SELECT component, week_start, sum(qty)::BIGINT AS gross_demand
FROM join_dispo_components
WHERE component IS NOT NULL AND figure IN ('NetForecast', 'CustOrders RDD')
GROUP BY ALL
