-- uses: short_groups, forward_mean
WITH risks AS (
    SELECT soi, count(*) AS groups_used, count(first_short_week) AS groups_short,
           min(first_short_week) AS first_short_week,
           first(group_id ORDER BY short_groups.first_short_week NULLS LAST, group_id) AS limiting_group
    FROM (SELECT DISTINCT soi, group_id FROM group_master WHERE soi IS NOT NULL AND group_id IS NOT NULL)
    LEFT JOIN short_groups USING (group_id)
    GROUP BY soi
)
SELECT *, (SELECT coalesce(sum(average_5mth), 0) FROM forward_mean WHERE soi = risks.soi) AS monthly_demand
FROM risks
WHERE groups_short > 0
