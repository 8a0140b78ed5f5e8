-- uses: dispo_clean
SELECT * FROM dispo_clean WHERE export_date = DATE '2024-10-14'
