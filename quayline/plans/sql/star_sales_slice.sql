WITH attributed AS (
    SELECT
        order_year,
        quarter(order_date)::INT AS order_quarter,
        if(customer_id IS NULL, NULL, first_value(customer_segment) OVER (
            PARTITION BY customer_id ORDER BY order_ts DESC NULLS LAST, order_item_id DESC
        )) AS customer_segment,
        if(department_id IS NULL, NULL, min(department_name) OVER (PARTITION BY department_id))
            AS department_name,
        if(category_id IS NULL, NULL, min(category_name) OVER (PARTITION BY category_id))
            AS category_name,
        net,
        earned
    FROM lines
)
SELECT
    order_year, order_quarter, customer_segment, department_name, category_name,
    count(*) AS lines,
    sum(net)::DOUBLE AS net_sales,
    sum(earned)::DOUBLE AS profit
FROM attributed
GROUP BY ALL
