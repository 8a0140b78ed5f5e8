-- uses: group_links, short_groups
WITH RECURSIVE reached (group_id, hops, source_group) USING KEY (group_id) AS (
    SELECT group_id, 0, group_id FROM short_groups
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(source_group)
    FROM reached JOIN group_links USING (group_id)
    WHERE neighbour NOT IN (SELECT group_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
