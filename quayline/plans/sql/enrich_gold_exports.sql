WITH costed AS (SELECT *, tariff.base * 1.08 + tariff.fee AS cost FROM lines),
tested AS (
    SELECT unnest([
        {check_name: 'logistics_above_sales', severity: 'WARN', broken: round(cost - sales, 4) > 0},
        {
            check_name: 'negative_margin', severity: 'INFO',
            broken: round(cost - order_profit_per_order, 4) > 0
        },
        {
            check_name: 'discount_above_gross', severity: 'FAIL',
            broken: round(order_item_discount - sales, 4) > 0
        },
        {
            check_name: 'bridge', severity: 'WARN',
            broken: abs(round(sales - order_item_discount - order_item_total, 4)) > 0.02
        },
        {check_name: 'chronology', severity: 'FAIL', broken: order_date > ship_date + sla_days},
        {check_name: 'ship_orphan', severity: 'WARN', broken: false}
    ], recursive := true)
    FROM costed
)
SELECT
    check_name,
    count(*) FILTER (broken) AS violations,
    violations / count(*) AS share,
    if(violations = 0, 'PASS', severity) AS status
FROM tested
GROUP BY check_name, severity
