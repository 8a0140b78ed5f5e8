-- uses: material_lead_times
WITH in_force AS (
    SELECT row_id, pr_item, reqd_date, export_date, lead_days, entered_at::DATE + lead_days AS earliest_date
    FROM po_lines JOIN material_lead_times ON codenumber = pr_item AND export_date <= entered_at::DATE
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY export_date DESC) = 1
)
SELECT *, (earliest_date - reqd_date)::INT AS days_short FROM in_force WHERE reqd_date < earliest_date
