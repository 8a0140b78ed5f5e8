-- uses: supply_ledger, group_balances, scheduled_receipts, balance_supply_sheets, group_overview
-- uses: allocation, forecast_check, system_index, dos_groups, purchase_orders
WITH counts (table_name, report, row_count) AS (
    SELECT 'supply_ledger', 'supply', count(*) FROM supply_ledger
    UNION ALL SELECT 'group_balances', 'balances', count(*) FROM group_balances
    UNION ALL SELECT 'scheduled_receipts', 'balances', count(*) FROM scheduled_receipts
    UNION ALL SELECT 'balance_supply_sheets', 'balances', count(*) FROM balance_supply_sheets
    UNION ALL SELECT 'group_overview', 'overview', count(*) FROM group_overview
    UNION ALL SELECT 'overview_bom', 'overview', count(*) FROM overview_bom
    UNION ALL SELECT 'overview_dispo', 'overview', count(*) FROM overview_dispo
    UNION ALL SELECT 'overview_supply', 'overview', count(*) FROM overview_supply
    UNION ALL SELECT 'allocation', 'allocation', count(*) FROM allocation
    UNION ALL SELECT 'forecast_check', 'forecast_check', count(*) FROM forecast_check
    UNION ALL SELECT 'system_index', 'forecast_check', count(*) FROM system_index
    UNION ALL SELECT 'dos_soi', 'dos', count(*) FROM dos_soi
    UNION ALL SELECT 'dos_groups', 'dos', count(*) FROM dos_groups
    UNION ALL SELECT 'purchase_orders', 'orders', count(*) FROM purchase_orders
)
SELECT table_name, report, '16102024_2000' AS run_stamp, row_count FROM counts
