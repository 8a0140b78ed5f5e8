-- uses: dispo_clean, distinct_dimensions, known_groups
WITH weeks AS (
    SELECT export_date, n, date_trunc('week', export_date)::DATE + 7 * n::INT AS week_start
    FROM (SELECT DISTINCT export_date FROM dispo_export), range(19) AS offsets (n)
), figures AS (
    SELECT export_date, group_id, week_start, sum(qty) FILTER (figure = 'Stock') AS stock,
           sum(qty) FILTER (figure IN ('NetForecast', 'CustOrders RDD')) AS demand
    FROM dispo_clean JOIN distinct_dimensions USING (codenumber)
    GROUP BY ALL
), supply AS (
    SELECT group_id, date_trunc('week', etd)::DATE AS week_start, sum(qty) AS confirmed
    FROM shipment_ledger
    WHERE kind = 'confirmed' AND NOT isnan(qty)
    GROUP BY ALL
), series AS (
    SELECT export_date, group_id, week_start,
           sum(IF(n = 0, coalesce(stock, 0), 0) + coalesce(confirmed, 0) - coalesce(demand, 0))
           OVER (PARTITION BY export_date, group_id ORDER BY n) AS balance
    FROM (SELECT * FROM weeks, known_groups)
    LEFT JOIN figures USING (export_date, group_id, week_start)
    LEFT JOIN supply USING (group_id, week_start)
), lows AS (
    SELECT export_date, group_id, min(balance) AS lowest_balance,
           min(week_start) FILTER (balance < 0) AS first_short_week,
           lag(min(balance)) OVER (PARTITION BY group_id ORDER BY export_date) AS lowest_before
    FROM series
    GROUP BY export_date, group_id
)
SELECT * EXCLUDE (lowest_before),
       CASE WHEN lowest_before IS NULL THEN NULL
            WHEN lowest_balance < 0 THEN IF(lowest_before < 0, 'lasting', 'new')
            ELSE IF(lowest_before < 0, 'resolved', 'clear') END AS trend
FROM lows
