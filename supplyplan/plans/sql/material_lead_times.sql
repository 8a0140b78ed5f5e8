SELECT replace(codenumber, '''', '') AS codenumber, export_date, max(planned_deliv_days) AS lead_days
FROM dispo_export
WHERE planned_deliv_days IS NOT NULL
GROUP BY ALL
