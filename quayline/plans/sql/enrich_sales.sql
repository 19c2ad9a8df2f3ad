SELECT
    order_item_id,
    order_date,
    tariff.type AS delivery_type,
    tariff.base::DOUBLE AS base_freight_cost,
    (tariff.base * 0.08)::DOUBLE AS fuel_surcharge,
    tariff.fee::DOUBLE AS warehouse_handling_fee,
    sales AS gross_revenue,
    fuel_surcharge AS base_fuel_cost,
    base_freight_cost + fuel_surcharge + warehouse_handling_fee AS cost_to_serve_amount,
    round(order_profit_per_order - cost_to_serve_amount, 4) AS net_margin
FROM lines
