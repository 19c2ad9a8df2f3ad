SELECT *, avg(returning_rate) OVER (PARTITION BY year_month[:4]) AS mean_returning_rate
FROM (
    SELECT
        year_month,
        count(DISTINCT customer_id) AS active_customers,
        count(DISTINCT customer_id) FILTER (first_date >= month_start) AS new_customers,
        count(DISTINCT customer_id) FILTER (year(first_date) < order_year) AS returning_customers,
        returning_customers / active_customers AS returning_rate
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM purchases)
    WHERE order_year <> 2018
    GROUP BY year_month
)
