WITH labels AS (
    SELECT field, label, count(*) AS occurrences, contains(label, chr(65533)) AS is_corrupt
    FROM (
        SELECT
            unnest(['country', 'country', 'city', 'city']) AS field,
            unnest([order_country_std, customer_country_std, order_city_std, customer_city_std])
                AS label
        FROM lines
    )
    GROUP BY field, label
),
unfixed AS (
    SELECT * FROM labels
    ANTI JOIN fixes ON fixes.field = labels.field AND bad_value = label
    WHERE is_corrupt
)
SELECT
    bad.field,
    bad.label AS bad_value,
    bad.occurrences,
    count(good.label) AS candidates,
    first(good.label ORDER BY good.occurrences DESC, good.label) AS suggestion
FROM unfixed bad
LEFT JOIN labels good
    ON good.field = bad.field
    AND NOT good.is_corrupt
    AND length(good.label) = length(bad.label)
    AND list_bool_and([
        bad.label[i] IN (chr(65533), good.label[i]) FOR i IN generate_series(1, length(bad.label))
    ])
GROUP BY ALL
