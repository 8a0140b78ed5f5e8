-- uses: group_balances
PIVOT (
    SELECT group_id, group_description, scenario, NULL::VARCHAR AS comments, negative_balance,
           replace(lower(week_label), '.', '_') AS week_name, balance
    FROM group_balances
)
ON week_name IN (
    'w42_2024', 'w43_2024', 'w44_2024', 'w45_2024', 'w46_2024', 'w47_2024', 'w48_2024', 'w49_2024',
    'w50_2024', 'w51_2024', 'w52_2024', 'w1_2025', 'w2_2025', 'w3_2025', 'w4_2025', 'w5_2025',
    'w6_2025', 'w7_2025', 'w8_2025', 'w9_2025', 'w10_2025', 'w11_2025', 'w12_2025', 'w13_2025',
    'w14_2025', 'w15_2025'
)
USING max(balance)
