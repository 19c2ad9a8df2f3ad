WITH customers AS (
    SELECT min(month_start) AS cohort_month, list(DISTINCT order_year) AS years
    FROM purchases
    GROUP BY customer_id
),
years AS (SELECT DISTINCT order_year AS selected_year FROM purchases WHERE order_year <> 2018)
SELECT
    selected_year,
    cohort_month,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(customers.years, selected_year)) AS retained_customers,
    retained_customers / cohort_size AS retention_rate
FROM customers JOIN years ON year(cohort_month) < selected_year
GROUP BY selected_year, cohort_month
