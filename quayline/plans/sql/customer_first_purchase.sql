SELECT
    customer_id,
    min(order_date) AS first_purchase_date,
    min(month_start) AS cohort_month,
    min(order_date_key) AS first_order_date_key,
    min(year_month) AS first_purchase_year_month,
    (min(order_date_key) // 100)::INT AS first_purchase_sort
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id
