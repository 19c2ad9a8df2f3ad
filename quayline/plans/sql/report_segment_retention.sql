SELECT
    if(grouping(customer_segment) = 0, 'segment', 'year') AS level,
    order_year,
    customer_segment,
    count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (first_year = order_year) AS new_customers,
    count(DISTINCT customer_id) FILTER (first_year < order_year) AS returning_customers,
    returning_customers / active_customers AS returning_rate,
    count(DISTINCT order_id) / active_customers AS orders_per_customer,
    if(returning_rate < 0.65, 'red', 'ok') AS status
FROM (SELECT *, min(order_year) OVER (PARTITION BY customer_id) AS first_year FROM purchases)
WHERE order_year <> 2018
GROUP BY order_year, ROLLUP (customer_segment)
