-- uses: material_flows
WITH running AS (
    SELECT *, sum(requested - confirmed) OVER (PARTITION BY codenumber ORDER BY week_no)::BIGINT AS backlog
    FROM material_flows
)
SELECT codenumber, count(*) FILTER (backlog > 0)::INT AS weeks_behind,
       sum(backlog) FILTER (backlog > 0)::BIGINT AS unit_weeks, max(backlog) AS peak_backlog,
       first(week_start ORDER BY backlog DESC, week_no) AS peak_week,
       max(backlog) FILTER (week_no = 26) AS closing_backlog
FROM running
GROUP BY ALL
HAVING peak_backlog > 0
