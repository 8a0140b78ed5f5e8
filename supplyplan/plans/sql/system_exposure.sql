-- uses: short_groups, attach_rates_clean
WITH mix AS (
    SELECT system_key, soi, max(rate) AS rate
    FROM attach_rates_clean
    WHERE month_start = DATE '2024-10-01' AND measure_name = 'Attach Rate Override'
      AND soi IS NOT NULL AND rate > 0
    GROUP BY ALL
), risks AS (
    SELECT soi, min(first_short_week) AS short_week
    FROM group_master JOIN short_groups USING (group_id)
    GROUP BY ALL
)
SELECT system_key, count(*) AS planned_sois, count(short_week) AS sois_at_risk,
       coalesce(sum(rate) FILTER (short_week IS NOT NULL), 0) / sum(rate) AS rate_share_at_risk,
       min(short_week) AS first_short_week
FROM mix LEFT JOIN risks USING (soi)
GROUP BY ALL
