-- uses: gross_demand, opening_stock
SELECT component, stock, week_start, demand.gross_demand
FROM gross_demand AS demand LEFT JOIN opening_stock USING (component)
