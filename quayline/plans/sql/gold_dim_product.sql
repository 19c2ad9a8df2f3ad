SELECT *, count(*) OVER (PARTITION BY product_card_id) AS key_rows
FROM (
    SELECT DISTINCT
        product_card_id, product_name, product_category_id, category_id, department_id,
        product_price AS catalog_price,
        product_description,
        product_status::BIGINT AS product_status
    FROM lines
)
