SELECT n + 1 AS week_no, DATE '2024-10-14' + 7 * n::INT AS week_start FROM range(26) AS weeks (n)
