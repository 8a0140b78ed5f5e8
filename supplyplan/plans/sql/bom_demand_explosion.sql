WITH usages AS (
    SELECT soi, codenumber, max(usage_qty) AS usage_qty
    FROM group_master
    WHERE codenumber IS NOT NULL AND NOT isnan(usage_qty)
    GROUP BY ALL
), month_cells AS (
    SELECT soi, generate_subscripts(months, 1)::INT AS month_no, unnest(months) AS units
    FROM (SELECT soi, [c.val FOR c IN cells IF contains(c.heading, '[')] AS months FROM soi_forecast)
)
SELECT codenumber, month_no, sum(units * usage_qty) AS required_qty, count(DISTINCT soi) AS sois
FROM month_cells JOIN usages USING (soi)
WHERE usage_qty > 0 AND NOT isnan(units)
GROUP BY ALL
