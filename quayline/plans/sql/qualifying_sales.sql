SELECT
    year_month,
    market,
    sum(net)::DOUBLE AS reported_net_sales,
    sum(if(canceled, 0, net))::DOUBLE AS net_sales,
    sum(if(canceled, net, 0))::DOUBLE AS canceled_sales,
    count(DISTINCT order_id) FILTER (NOT canceled) AS orders,
    count(DISTINCT customer_id) FILTER (NOT canceled) AS customers,
    net_sales / nullif(orders, 0) AS avg_order_value
FROM lines
GROUP BY year_month, market
