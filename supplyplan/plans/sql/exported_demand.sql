-- uses: dispo_clean
SELECT export_date, codenumber, week_start, sum(qty) AS qty
FROM dispo_clean
WHERE figure IN ('NetForecast', 'CustOrders RDD') AND codenumber IS NOT NULL
GROUP BY ALL
