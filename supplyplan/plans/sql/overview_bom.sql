SELECT group_id, soi_status, soi, component_status, codenumber,
       coalesce(sum(usage_qty) FILTER (NOT isnan(usage_qty)), 0) AS usage_qty
FROM group_master
WHERE group_id || soi_status || soi || component_status || codenumber IS NOT NULL
GROUP BY ALL
