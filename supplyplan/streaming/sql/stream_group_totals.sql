-- uses: dispo_clean, distinct_dimensions
SELECT export_date, group_id, week_start,
       sum(IF(figure = 'Stock', qty, 0))::BIGINT AS stock,
       sum(IF(figure = 'NetForecast', qty, 0))::BIGINT AS net_forecast,
       sum(IF(figure = 'CustOrders CDD', qty, 0))::BIGINT AS orders_cdd,
       sum(IF(figure = 'CustOrders RDD', qty, 0))::BIGINT AS orders_rdd
FROM dispo_clean JOIN distinct_dimensions USING (codenumber)
WHERE figure IN ('Stock', 'NetForecast', 'CustOrders CDD', 'CustOrders RDD')
GROUP BY ALL
