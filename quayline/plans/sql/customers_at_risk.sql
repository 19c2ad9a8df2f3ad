SELECT
    customer_id,
    count(DISTINCT order_id) FILTER (age BETWEEN 365 AND 729) AS prior_orders,
    count(DISTINCT order_id) FILTER (age < 365) AS recent_orders,
    round(sum(if(age BETWEEN 365 AND 729, net, 0)), 2)::DOUBLE AS prior_net_sales,
    round(sum(if(age < 365, net, 0)), 2)::DOUBLE AS recent_net_sales,
    min(age)::INT AS days_since_last_order
FROM (SELECT *, max(order_date) OVER () - order_date AS age FROM purchases WHERE NOT canceled)
GROUP BY customer_id
HAVING prior_orders > 0
QUALIFY rank() OVER (ORDER BY prior_net_sales DESC) - 1 < count(*) OVER () / 5
    AND recent_orders < prior_orders
