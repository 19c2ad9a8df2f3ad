WITH accounts AS (
    SELECT customer_id, order_year, customer_segment, round(sum(net), 2) AS spend
    FROM purchases
    GROUP BY ALL
),
placed AS (
    SELECT * FROM accounts JOIN contract_terms USING (customer_segment)
    WHERE spend >= annual_spend_min_usd AND spend < annual_spend_max_usd
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, order_year, customer_segment
        ORDER BY annual_spend_min_usd DESC, tier_label
    ) = 1
),
arrivals AS (
    SELECT *, greatest(days_for_shipping_real - sla_days, 0) AS days_over
    FROM purchases
    WHERE days_for_shipping_real IS NOT NULL AND NOT canceled
),
served AS (
    SELECT
        order_year, customer_segment, tier_label, customer_id,
        avg((days_over = 0)::INT) < first(sla_service_level_target_pct) AS is_missed,
        sum(net * sla_penalty_pct_per_day * greatest(days_over - grace_period_hours / 24, 0))
            AS owed
    FROM placed LEFT JOIN arrivals USING (customer_id, order_year, customer_segment)
    GROUP BY ALL
)
SELECT
    order_year, customer_segment, tier_label,
    count(*) AS accounts,
    count(*) FILTER (is_missed) AS missed_accounts,
    coalesce(sum(owed), 0) AS penalty
FROM served
GROUP BY ALL
