WITH systems AS (
    SELECT left(replace(system_name, ' ', '_'), 31) AS system_key, system_status,
           min(row_id) AS first_row_id, count(DISTINCT system_name) AS source_names
    FROM attach_export
    WHERE NOT contains(system_name, ' CS')
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_row_id) AS list_no, * FROM systems
