-- uses: unpivot_supply, split_supply_kind
SELECT unpivot_supply.*, kind
FROM unpivot_supply JOIN split_supply_kind USING (row_id)
WHERE etd >= DATE '2024-10-14' AND qty <> 0
