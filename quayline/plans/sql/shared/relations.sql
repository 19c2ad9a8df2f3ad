-- The relations that every statement may use.
WITH parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date_dateorders, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(order_date_dateorders, '%m/%d/%Y %H:%M') END AS order_ts,
        CASE WHEN regexp_full_match(shipping_date_dateorders, '\d\d?/\d\d?/\d{4} \d\d?:\d\d')
            THEN try_strptime(shipping_date_dateorders, '%m/%d/%Y %H:%M') END AS ship_ts,
        regexp_replace(
            trim(COLUMNS('^(market|shipping_mode|\w+_(?:region|country|state|city))$'), ' '),
            '[ \t\n\v\f\r]+', ' ', 'g'
        ) AS "\1_std",
        order_zipcode AS order_zipcode_std,
        customer_zipcode AS customer_zipcode_std
    FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM order_line_feed)
),
keyed AS (
    SELECT
        *,
        upper(regexp_replace(
            regexp_replace(COLUMNS('^(\w+)_std$'), '[^\p{L}\p{N} ]', '', 'g'), ' +', ' ', 'g'
        )) AS "\1_key",
        ['EE. UU.', 'EE.UU.', 'EE UU', 'ESTADOS UNIDOS', 'Estados Unidos', 'United States'] AS usa
    FROM parsed
),
described AS (
    SELECT
        * EXCLUDE (usa) REPLACE (
            if(list_contains(usa, order_country_std), 'USA', order_country_key)
                AS order_country_key,
            if(list_contains(usa, customer_country_std), 'USA', customer_country_key)
                AS customer_country_key,
            coalesce(order_zipcode_key, '') AS order_zipcode_key,
            coalesce(customer_zipcode_key, '') AS customer_zipcode_key
        ),
        order_ts::DATE AS order_date,
        ship_ts::DATE AS ship_date,
        strftime(order_ts, '%Y%m%d')::BIGINT AS order_date_key,
        strftime(ship_ts, '%Y%m%d')::BIGINT AS ship_date_key,
        year(order_ts)::INT AS order_year,
        strftime(order_ts, '%Y-%m') AS year_month,
        date_trunc('month', order_ts)::DATE AS month_start,
        coalesce(sales, 0)::DECIMAL(24, 6) AS gross,
        coalesce(order_item_total, 0)::DECIMAL(24, 6) AS net,
        coalesce(order_item_discount, 0)::DECIMAL(24, 6) AS discount,
        coalesce(order_profit_per_order, 0)::DECIMAL(24, 6) AS earned,
        coalesce(order_item_quantity, 0)::BIGINT AS units,
        coalesce(order_item_quantity, 0) * CASE shipping_mode
            WHEN 'Same Day' THEN 8 WHEN 'First Class' THEN 5 WHEN 'Second Class' THEN 3 ELSE 1.5
        END AS freight,
        CASE shipping_mode
            WHEN 'Same Day' THEN {type: 'Same-Day Express', base: 8.50, fee: 4.00}
            WHEN 'First Class' THEN {type: 'Major DC Pallet Drop', base: 5.00, fee: 2.50}
            WHEN 'Second Class' THEN {type: 'Regional Fragmented Delivery', base: 3.00, fee: 1.50}
            WHEN 'Standard Class' THEN {type: 'Regional Fragmented Delivery', base: 1.75, fee: 1.50}
            ELSE {type: 'Regional Fragmented Delivery', base: 2.00, fee: 1.50}
        END AS tariff,
        CASE shipping_mode
            WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 3 WHEN 'Second Class' THEN 5 ELSE 7
        END AS sla_days,
        CASE
            WHEN order_item_discount_rate = 0 THEN 1
            WHEN order_item_discount_rate < 0 THEN NULL
            WHEN order_item_discount_rate <= 0.05 THEN 2
            WHEN order_item_discount_rate <= 0.10 THEN 3
            WHEN order_item_discount_rate <= 0.15 THEN 4
            WHEN order_item_discount_rate <= 0.20 THEN 5
            WHEN order_item_discount_rate <= 0.25 THEN 6
        END::BIGINT AS discount_band_key,
        days_for_shipping_real::BIGINT - days_for_shipment_scheduled AS variance,
        if(days_for_shipping_real > days_for_shipment_scheduled, 1, 0) AS is_late_by_days,
        coalesce(late_delivery_risk = 1, false) AS late,
        if(late_delivery_risk = 1, order_id, NULL) AS late_order_id,
        coalesce(delivery_status = 'Shipping canceled', false) AS canceled
    FROM keyed
),
lines AS (SELECT * FROM described WHERE change_id IS NULL),
changes AS (SELECT DISTINCT * FROM described WHERE change_id IS NOT NULL),
dated AS (SELECT * FROM lines WHERE order_ts IS NOT NULL),
purchases AS (SELECT * FROM dated WHERE customer_id IS NOT NULL),
report_lines AS (SELECT * FROM lines WHERE order_year IS DISTINCT FROM 2018),
axis_lines AS (
    SELECT
        *,
        unnest(['Product Category', 'Product Department', 'Shipping Mode', 'Market Region'])
            AS axis,
        unnest([category_name, department_name, shipping_mode, order_region_std]) AS member
    FROM report_lines
),
newest_lines AS (
    SELECT * FROM described
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
),
calendar AS (
    SELECT unnest(generate_series(
        least(min(order_date), min(ship_date)),
        greatest(max(order_date), max(ship_date)),
        INTERVAL 1 DAY
    ))::DATE AS date
    FROM lines
),
fixes AS (
    SELECT field, bad_value, min(good_value) AS good_value
    FROM text_fixes
    WHERE good_value IS NOT NULL
    GROUP BY ALL
),
corrected AS (
    SELECT
        described.*,
        coalesce(a.good_value, order_country_std) AS order_country_clean,
        coalesce(b.good_value, order_city_std) AS order_city_clean,
        coalesce(c.good_value, customer_country_std) AS customer_country_clean,
        coalesce(d.good_value, customer_city_std) AS customer_city_clean
    FROM described
    LEFT JOIN fixes a ON a.field = 'country' AND a.bad_value = order_country_std
    LEFT JOIN fixes b ON b.field = 'city' AND b.bad_value = order_city_std
    LEFT JOIN fixes c ON c.field = 'country' AND c.bad_value = customer_country_std
    LEFT JOIN fixes d ON d.field = 'city' AND d.bad_value = customer_city_std
),
rights AS (
    SELECT DISTINCT lower(rtrim(user_email, ' ')) AS email, lower(rtrim(market, ' ')) AS granted
    FROM user_markets
),
records AS (
    SELECT
        *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            if(f LIKE '"%', replace(f[2:-3], '""', '"'), f[1:-2])
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
        ] END AS fields
    FROM landing_lines
),
headers AS (
    SELECT
        file_name,
        fields AS raw_names,
        [
            regexp_replace(regexp_replace(regexp_replace(
                lower(regexp_replace(f, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g')),
                '[\s\v\p{Z}/-]', '_', 'g'), '[^a-z0-9_]', '', 'g'), '_+', '_', 'g')
            FOR f IN fields
        ] AS names
    FROM records
    WHERE is_header AND line <> ''
),
delivered AS (
    SELECT
        file_name,
        line_no,
        fields,
        names,
        CASE
            WHEN len(fields) IS DISTINCT FROM len(names) OR fields IS NULL THEN 'malformed'
            WHEN try_cast(regexp_extract(
                fields[list_position(names, 'order_item_id')], '^\s*([+-]?\d+)\s*$', 1
            ) AS BIGINT) IS NULL THEN 'bad_id'
            ELSE 'loaded'
        END AS outcome
    FROM records LEFT JOIN headers USING (file_name)
    WHERE NOT is_header
),
loaded_fields AS (
    SELECT
        file_name,
        line_no,
        name,
        nullif(fields[list_position(names, name)], '') AS text,
        try_cast(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS whole,
        try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1) AS DOUBLE) AS amount
    FROM (SELECT *, unnest(list_distinct(names)) AS name FROM delivered WHERE outcome = 'loaded')
)
