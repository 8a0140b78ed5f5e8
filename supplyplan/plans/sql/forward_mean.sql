WITH forward AS (
    SELECT *, [c.val FOR c IN cells IF contains(c.heading, '[')][2:6] AS months FROM soi_forecast
)
SELECT row_id, soi, measure_name,
       round_even(list_avg([x FOR x IN months IF NOT isnan(x)]), 0) AS average_5mth
FROM forward
