-- uses: material_lead_times, group_materials
SELECT group_id, max(lead_days) AS lead_days
FROM material_lead_times JOIN group_materials USING (codenumber)
WHERE export_date = DATE '2024-10-14'
GROUP BY ALL
