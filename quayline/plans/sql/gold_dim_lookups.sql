SELECT DISTINCT
    'category' AS dimension,
    category_id AS member_id,
    category_name AS label,
    NULL::DOUBLE AS rate_min,
    NULL::DOUBLE AS rate_max
FROM lines WHERE category_id IS NOT NULL
UNION SELECT 'department', department_id, department_name, NULL, NULL
FROM lines WHERE department_id IS NOT NULL
UNION SELECT 'market', NULL, market, NULL, NULL FROM lines WHERE market IS NOT NULL
UNION SELECT 'discount_band', 1, '0% (No Discount)', 0, 0
UNION SELECT 'discount_band', n + 2, format('>{}% to {}%', 5 * n, 5 * n + 5), n / 20, (n + 1) / 20
FROM range(5) steps(n)
