-- uses: dos_soi
SELECT group_id, coalesce(sum(average_5mth), 0) AS average_5mth
FROM dos_soi
WHERE group_id IS NOT NULL
GROUP BY ALL
