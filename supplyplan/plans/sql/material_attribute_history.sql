WITH sightings AS (
    SELECT replace(codenumber, '''', '') AS material, frame_contract, export_date,
           vendor_name, planned_deliv_days, strat_buyer
    FROM dispo_export
    WHERE codenumber IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY material, frame_contract, export_date)
), starts AS (
    SELECT * FROM sightings
    WINDOW entity AS (PARTITION BY material, frame_contract ORDER BY export_date)
    QUALIFY row_number() OVER entity = 1
         OR vendor_name IS DISTINCT FROM lag(vendor_name) OVER entity
         OR planned_deliv_days IS DISTINCT FROM lag(planned_deliv_days) OVER entity
         OR strat_buyer IS DISTINCT FROM lag(strat_buyer) OVER entity
)
SELECT material AS codenumber, frame_contract, (row_number() OVER versions)::INT AS version_no, vendor_name,
       planned_deliv_days, strat_buyer, export_date AS valid_from, lead(export_date) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY material, frame_contract ORDER BY export_date)
