WITH accounts AS (
    SELECT customer_id, order_year, customer_segment, round(sum(net), 2)::DOUBLE AS annual_spend
    FROM purchases
    GROUP BY ALL
)
SELECT
    accounts.*, tier_label, rebate_pct, payment_terms_days,
    coalesce(annual_spend * rebate_pct, 0) AS rebate
FROM accounts LEFT JOIN contract_terms terms
    ON terms.customer_segment = accounts.customer_segment
    AND annual_spend >= annual_spend_min_usd AND annual_spend < annual_spend_max_usd
QUALIFY row_number() OVER (
    PARTITION BY customer_id, order_year, accounts.customer_segment
    ORDER BY annual_spend_min_usd DESC, tier_label
) = 1
