-- uses: forward_mean
SELECT row_id, group_id, soi, measure_name, average_5mth
FROM forward_mean LEFT JOIN (SELECT DISTINCT soi, group_id FROM group_master) USING (soi)
