WITH members AS (
    SELECT
        unnest(['customer', 'product', 'category', 'department']) AS dimension,
        unnest([customer_id, product_card_id, category_id, department_id]) AS member
    FROM lines
    UNION
    SELECT unnest(['order_date', 'ship_date']), strftime(date, '%Y%m%d')::BIGINT FROM calendar
),
used AS (
    SELECT
        batch_id,
        unnest(['customer', 'product', 'category', 'department', 'order_date', 'ship_date'])
            AS dimension,
        unnest([
            customer_id, product_card_id, category_id, department_id, order_date_key, ship_date_key
        ]) AS key
    FROM changes
)
SELECT
    batch_id,
    used.dimension,
    count(*) AS fact_rows,
    count(*) - count(key) AS null_keys,
    count(key) - count(member) AS orphan_rows,
    count(DISTINCT key) FILTER (member IS NULL) AS new_members,
    1 - orphan_rows / fact_rows AS coverage
FROM used LEFT JOIN members ON members.dimension = used.dimension AND member = key
GROUP BY batch_id, used.dimension
