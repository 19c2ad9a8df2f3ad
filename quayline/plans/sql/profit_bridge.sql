WITH sold AS (
    SELECT
        category_name, product_card_id, units, gross, earned,
        gross - net AS given,
        net - earned AS cost,
        unnest([order_year, order_year + 1]) AS order_year,
        unnest([1, 0]) AS now
    FROM dated
),
products AS (
    SELECT
        category_name,
        order_year,
        sum(now * COLUMNS('^(units|gross|given|cost|earned)$'))::DOUBLE AS "new_\1",
        sum((1 - now) * COLUMNS('^(units|gross|given|cost|earned)$'))::DOUBLE AS "old_\1"
    FROM sold
    GROUP BY category_name, product_card_id, order_year
)
SELECT
    category_name,
    order_year,
    sum(old_earned) AS profit_last_year,
    sum(if(stays, (new_units - old_units) * old_earned / old_units, 0)) AS volume_effect,
    sum(if(stays, new_gross - new_units * old_gross / old_units, 0)) AS price_effect,
    sum(if(stays, new_units * old_given / old_units - new_given, 0)) AS discount_effect,
    sum(if(stays, new_units * old_cost / old_units - new_cost, 0)) AS cost_effect,
    sum(if(stays, 0, new_earned - old_earned)) AS range_effect,
    sum(new_earned) AS profit
FROM (SELECT *, old_units > 0 AND new_units > 0 AS stays FROM products)
WHERE order_year > (SELECT min(order_year) FROM dated)
    AND order_year <= (SELECT max(order_year) FROM dated)
GROUP BY category_name, order_year
