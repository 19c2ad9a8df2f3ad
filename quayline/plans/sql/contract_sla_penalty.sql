SELECT
    order_id,
    sum(net)::DOUBLE AS net_sales,
    max(days)::BIGINT AS max_chargeable_days,
    sum(net::DOUBLE * 0.02 * days) AS contract_penalty,
    if(bool_or(late), 0.03 * net_sales, 0) AS flat_penalty
FROM (
    SELECT *, if(
        ship_ts IS NULL OR canceled,
        0,
        greatest(coalesce(days_for_shipping_real, 0) - sla_days - 1, 0)
    ) AS days
    FROM lines
)
GROUP BY order_id
