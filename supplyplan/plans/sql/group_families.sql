-- uses: group_links, known_groups
WITH RECURSIVE reachable AS (
    SELECT group_id AS origin, group_id FROM known_groups
    UNION
    SELECT origin, neighbour FROM reachable JOIN group_links USING (group_id)
), members AS (
    SELECT group_id, min(origin) AS family_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT family_id, count(DISTINCT group_id) AS family_groups, count(DISTINCT codenumber) AS family_materials
    FROM members JOIN group_master USING (group_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (family_id)
