-- uses: material_flows
WITH totals AS (
    SELECT codenumber, sum(demand)::BIGINT AS gross_demand, stddev_pop(demand) / avg(demand) AS variation
    FROM material_flows
    GROUP BY ALL
    HAVING gross_demand > 0
), ranked AS (
    SELECT *, row_number() OVER by_demand AS demand_rank, sum(gross_demand) OVER by_demand AS running,
           sum(gross_demand) OVER () AS total
    FROM totals
    WINDOW by_demand AS (ORDER BY gross_demand DESC, codenumber)
)
SELECT codenumber, gross_demand, demand_rank, running / total AS running_share,
       CASE WHEN 100 * (running - gross_demand) < 80 * total THEN 'A'
            WHEN 100 * (running - gross_demand) < 95 * total THEN 'B' ELSE 'C' END AS abc_class,
       variation
FROM ranked
