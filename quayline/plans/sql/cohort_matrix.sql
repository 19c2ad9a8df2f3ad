WITH customers AS (
    SELECT min(month_start) AS cohort_month, list(DISTINCT month_start) AS months
    FROM purchases
    WHERE NOT canceled
    GROUP BY customer_id
),
followed AS (
    SELECT *, unnest(generate_series(
        cohort_month, (SELECT max(list_max(months)) FROM customers), INTERVAL 1 MONTH
    ))::DATE AS activity_month
    FROM customers
)
SELECT
    cohort_month,
    activity_month,
    date_diff('month', cohort_month, activity_month)::INT AS months_since,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(months, activity_month)) AS active_customers,
    active_customers / cohort_size AS retention_rate
FROM followed
GROUP BY cohort_month, activity_month
