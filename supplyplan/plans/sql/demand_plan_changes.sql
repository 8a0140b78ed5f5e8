-- uses: exported_demand
WITH pairs AS (
    SELECT export_date AS later, lag(export_date) OVER (ORDER BY export_date) AS earlier
    FROM (SELECT DISTINCT export_date FROM dispo_export)
), weeks AS (
    SELECT later, earlier, codenumber, week_start,
           coalesce(sum(qty) FILTER (export_date = earlier), 0) AS was,
           coalesce(sum(qty) FILTER (export_date = later), 0) AS now
    FROM pairs JOIN exported_demand
      ON export_date IN (earlier, later) AND week_start BETWEEN later AND earlier + 175
    GROUP BY later, earlier, codenumber, week_start
)
SELECT later AS export_date, codenumber, earlier AS previous_date, sum(was)::BIGINT AS previous_qty,
       sum(now)::BIGINT AS current_qty, count(*) FILTER (was <> now)::INT AS weeks_changed,
       sum(abs(now - was))::BIGINT AS moved_qty
FROM weeks
GROUP BY ALL
HAVING weeks_changed > 0
