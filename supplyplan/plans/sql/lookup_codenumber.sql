WITH listings AS (
    SELECT component, group_id, codenumber, group_description, group_status, min(row_id) AS added
    FROM group_master
    WHERE group_id IS NOT NULL AND component IS NOT NULL
    GROUP BY ALL
)
SELECT component, codenumber FROM listings QUALIFY added = max(added) OVER (PARTITION BY component)
