-- uses: exported_demand, group_materials, known_groups
WITH dates AS (
    SELECT DISTINCT export_date FROM dispo_export
), demand AS (
    SELECT group_id, export_date, week_start, sum(qty) AS qty
    FROM exported_demand JOIN group_materials USING (codenumber)
    GROUP BY ALL
), grid AS (
    SELECT group_id, earlier.export_date, later.export_date AS week_start
    FROM known_groups, dates AS earlier, dates AS later
    WHERE earlier.export_date < later.export_date
), cases AS (
    SELECT grid.*, coalesce(planned.qty, 0) AS plan, coalesce(shown.qty, 0) AS actual
    FROM grid
    LEFT JOIN demand AS planned USING (group_id, export_date, week_start)
    LEFT JOIN (SELECT * FROM demand WHERE export_date = week_start) AS shown USING (group_id, week_start)
)
SELECT group_id, ((week_start - export_date) // 7)::INT AS lag_weeks, count(*) AS pairs,
       sum(plan)::BIGINT AS planned_qty, sum(actual)::BIGINT AS actual_qty,
       sum(abs(plan - actual))::BIGINT AS abs_error,
       CASE WHEN actual_qty > 0 THEN abs_error / actual_qty END AS error_share,
       CASE WHEN actual_qty > 0 THEN (planned_qty - actual_qty) / actual_qty END AS bias_share
FROM cases
GROUP BY group_id, lag_weeks
