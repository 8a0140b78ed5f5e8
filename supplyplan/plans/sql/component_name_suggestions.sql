WITH names AS (
    SELECT component, bool_or(is_listed) AS is_listed,
           translate(replace(replace(component, ' ', ''), chr(160), ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT component, true AS is_listed FROM group_master UNION SELECT component, false FROM supplier_grid)
    WHERE component IS NOT NULL
    GROUP BY component
), near AS (
    -- levenshtein counts bytes, so it only narrows the pairs down; a code point has up to four.
    SELECT typed.component, known.component AS candidate, typed.plain AS a, known.plain AS b
    FROM names AS typed, names AS known
    WHERE NOT typed.is_listed AND known.is_listed AND levenshtein(typed.plain, known.plain) <= 4
), nearest AS (
    SELECT component, candidate, (a <> b)::INT AS distance
    FROM near
    WHERE list_bool_or([
        left(a, n) = left(b, n) AND (a[n + 2:] IN (b[n + 2:], b[n + 1:]) OR a[n + 1:] = b[n + 2:])
        FOR n IN range(len(a) + 1)
    ])
    QUALIFY distance = min(distance) OVER (PARTITION BY component)
)
SELECT component, min(candidate) AS suggestion, min(distance) AS distance, count(candidate) AS candidates
FROM names LEFT JOIN nearest USING (component)
WHERE NOT is_listed
GROUP BY ALL
