-- uses: forecast_balances, group_materials, current_vendor_codes
WITH lines AS (
    SELECT group_id, reqd_date, order_qty, vendor_code IS NOT NULL AS is_sent,
           count(*) OVER (PARTITION BY row_id) > 1 AS is_shared
    FROM po_lines JOIN group_materials ON codenumber = pr_item LEFT JOIN current_vendor_codes USING (vendor)
    WHERE order_qty > 0
), weeks AS (
    SELECT series.group_id, week_start, balance,
           coalesce(sum(order_qty) FILTER (is_sent), 0)::BIGINT AS ordered_so_far,
           coalesce(sum(order_qty) FILTER (NOT is_sent), 0)::BIGINT AS held_up_so_far,
           coalesce(sum(order_qty) FILTER (is_sent AND is_shared), 0)::BIGINT AS shared_so_far
    FROM forecast_balances AS series
    LEFT JOIN lines ON lines.group_id = series.group_id AND reqd_date < week_start + 7
    GROUP BY ALL
)
SELECT group_id, min(week_start) FILTER (balance < 0) AS first_short_week, -min(balance) AS needed_qty,
       max(ordered_so_far) AS ordered_qty,
       min(week_start) FILTER (balance + ordered_so_far < 0) AS short_week_with_orders,
       greatest(0, -min(balance + ordered_so_far)) AS uncovered_qty,
       max(held_up_so_far) AS held_up_qty, max(shared_so_far) AS shared_qty
FROM weeks
GROUP BY ALL
HAVING needed_qty > 0
