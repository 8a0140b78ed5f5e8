-- The statistics beside every planned row of the same system and sales item.
-- uses: rate_statistics
SELECT rate_statistics.*, plan.row_id AS override_row_id, plan.rates[target] AS override
FROM rate_statistics JOIN rate_series AS plan USING (system_key, soi)
WHERE plan.measure_name = 'Attach Rate Override'
