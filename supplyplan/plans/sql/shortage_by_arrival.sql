-- uses: forecast_balances
WITH transits AS (
    SELECT supplier, eta - etd AS days FROM shipment_ledger WHERE kind = 'confirmed' AND eta >= etd
), coming AS (
    SELECT group_id, qty, etd + ceil(coalesce(
               IF(eta >= etd, eta - etd, NULL),
               (SELECT avg(days) FROM transits WHERE supplier = line.supplier),
               (SELECT avg(days) FROM transits),
               0
           ))::INT AS arrival
    FROM shipment_ledger AS line
    WHERE kind = 'confirmed' AND NOT isnan(qty) AND status IS DISTINCT FROM 'Delivered'
      AND (arrival >= DATE '2024-10-14' OR status IN ('Shipped', 'Open_WH'))
), weeks AS (
    SELECT *, sum(IF(week_no = 1, stock, 0) - gross_demand) OVER (PARTITION BY group_id ORDER BY week_no) + (
        SELECT coalesce(sum(qty), 0) FROM coming WHERE group_id = series.group_id AND arrival < week_start + 7
    ) AS on_hand
    FROM forecast_balances AS series
    WHERE week_no <= 19
)
SELECT group_id, min(balance) AS lowest_by_departure,
       min(week_start) FILTER (balance < 0) AS short_week_by_departure,
       min(on_hand) AS lowest_by_arrival, min(week_start) FILTER (on_hand < 0) AS short_week_by_arrival
FROM weeks
GROUP BY ALL
