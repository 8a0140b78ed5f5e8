WITH days (calendar_date) AS (
    SELECT etd FROM shipment_ledger UNION SELECT eta FROM shipment_ledger UNION SELECT reqd_date FROM po_lines
)
SELECT calendar_date, date_trunc('week', calendar_date)::DATE AS week_start,
       'W' || week(calendar_date) || '.' || year(calendar_date) AS week_label,
       'W' || week(calendar_date) || '.' || isoyear(calendar_date) AS iso_week_label,
       strftime(calendar_date, 'CW%V_%Y') AS week_stamp,
       strftime(calendar_date, '%b-FY')
           || (year(calendar_date) - (month(calendar_date) < 4)::INT) % 100 AS fiscal_month,
       strftime(calendar_date, '%Y/%m/%d') AS upload_date, strftime(calendar_date, '%d%m%Y') AS day_stamp
FROM days
WHERE calendar_date IS NOT NULL
