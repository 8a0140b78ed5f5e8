-- uses: dispo_clean, distinct_dimensions, unpivot_supply, split_supply_kind, known_groups
WITH weeks AS (
    SELECT group_id, planned_on, planned_on + 7 * week_no::INT AS week_start
    FROM known_groups, (VALUES (DATE '2024-10-07'), (DATE '2024-10-14')) AS runs (planned_on), range(26) AS n (week_no)
), figures AS (
    SELECT group_id, export_date AS planned_on, week_start,
           sum(qty) FILTER (figure = 'Stock' AND week_start = export_date) AS stock,
           sum(qty) FILTER (figure IN ('NetForecast', 'CustOrders RDD')) AS demand
    FROM dispo_clean JOIN distinct_dimensions USING (codenumber)
    GROUP BY ALL
), commitments AS (
    SELECT group_id, unpivot_supply.grid_date AS planned_on, date_trunc('week', etd)::DATE AS week_start,
           sum(qty) AS supply
    FROM unpivot_supply
    JOIN (SELECT row_id FROM split_supply_kind WHERE kind = 'confirmed') USING (row_id)
    JOIN (SELECT DISTINCT component, group_id FROM group_master) USING (component)
    GROUP BY ALL
), series AS (
    SELECT group_id, planned_on, week_start,
           coalesce(stock, 0) AS opening, coalesce(supply, 0) AS inflow, coalesce(demand, 0) AS outflow,
           sum(opening + inflow - outflow) OVER (PARTITION BY group_id, planned_on ORDER BY week_start) AS balance
    FROM weeks
    LEFT JOIN figures USING (group_id, planned_on, week_start)
    LEFT JOIN commitments USING (group_id, planned_on, week_start)
)
SELECT later.group_id, later.week_start, earlier.balance AS previous_balance,
       sum(later.opening) OVER so_far - first_week.balance AS opening_effect,
       sum(later.inflow - earlier.inflow) OVER so_far AS supply_effect,
       (sum(earlier.outflow - later.outflow) OVER so_far)::DOUBLE AS demand_effect,
       later.balance AS current_balance, later.balance < 0 AND earlier.balance >= 0 AS newly_short
FROM series AS later
JOIN series AS earlier
  ON earlier.group_id = later.group_id AND earlier.week_start = later.week_start AND earlier.planned_on < later.planned_on
JOIN series AS first_week ON first_week.group_id = later.group_id AND first_week.week_start = DATE '2024-10-07'
WINDOW so_far AS (PARTITION BY later.group_id ORDER BY later.week_start)
