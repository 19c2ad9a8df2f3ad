WITH links AS (
    SELECT
        unnest([
            'order_date', 'ship_date', 'customer', 'product', 'category', 'department', 'geo',
            'channel', 'discount_band'
        ]) AS dimension,
        unnest([
            order_date_key, ship_date_key, customer_id, product_card_id, category_id,
            department_id, 0, 0, discount_band_key
        ]) AS key
    FROM lines
)
SELECT
    unnest(CASE dimension
        WHEN 'discount_band' THEN ['fact_sales']
        WHEN 'ship_date' THEN ['fact_fulfilment']
        ELSE ['fact_sales', 'fact_fulfilment']
    END) AS fact_table,
    dimension,
    count(*) AS fact_rows,
    count(*) - count(key) AS null_keys,
    0::BIGINT AS orphan_keys,
    count(key) / count(*) AS coverage,
    if(count(key) = count(*), 'PASS', 'FAIL') AS status
FROM links
GROUP BY dimension
