-- uses: dispo_clean
WITH sums AS (
    SELECT codenumber, figure, week_start, sum(qty)::BIGINT AS qty, export_date
    FROM dispo_clean
    WHERE codenumber IS NOT NULL AND figure IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER cell AS versions
FROM sums
WINDOW cell AS (PARTITION BY codenumber, figure, week_start)
QUALIFY export_date = max(export_date) OVER cell
