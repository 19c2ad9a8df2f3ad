SELECT
    ['year_market', 'year', 'market', 'total'][grouping(order_year, market) + 1] AS level,
    order_year,
    market,
    sum(gross)::DOUBLE AS gross_sales,
    sum(net)::DOUBLE AS net_sales,
    sum(discount)::DOUBLE AS discount_amount,
    sum(earned)::DOUBLE AS profit,
    sum(units)::BIGINT AS quantity,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT order_item_id) AS order_items,
    discount_amount / nullif(gross_sales, 0) AS discount_rate,
    profit / nullif(net_sales, 0) AS gross_margin_ratio,
    net_sales / orders AS avg_order_value,
    net_sales / nullif(quantity, 0) AS avg_unit_price,
    profit / orders AS profit_per_order,
    quantity / orders AS units_per_order
FROM lines
GROUP BY CUBE (order_year, market)
