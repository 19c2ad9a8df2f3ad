WITH sightings AS (
    SELECT
        order_id,
        unnest(['order_country', 'customer_country', 'order_city', 'customer_city']) AS column_name,
        unnest(['country', 'country', 'city', 'city']) AS field,
        unnest([order_country_std, customer_country_std, order_city_std, customer_city_std])
            AS bad_value
    FROM lines
),
entries AS (
    SELECT field, bad_value, coalesce(good_value, bad_value) AS entered
    FROM text_fix_batches
    QUALIFY row_number() OVER (
        PARTITION BY field, bad_value ORDER BY batch_no DESC, entry_id DESC
    ) = 1
),
cleaned AS (
    SELECT
        *,
        coalesce(good_value, bad_value) AS clean_before,
        coalesce(entered, clean_before) AS clean_after,
        contains(clean_before, chr(65533))::INT + 2 * contains(clean_after, chr(65533))::INT AS kind
    FROM sightings
    LEFT JOIN fixes USING (field, bad_value)
    LEFT JOIN entries USING (field, bad_value)
)
SELECT
    column_name, bad_value AS label, clean_before, clean_after,
    ['relabelled', 'repaired', 'regressed', 'still_corrupt'][kind + 1] AS outcome,
    count(*) AS lines,
    count(DISTINCT order_id) AS orders
FROM cleaned
WHERE kind >= 2 OR clean_before <> clean_after
GROUP BY ALL
