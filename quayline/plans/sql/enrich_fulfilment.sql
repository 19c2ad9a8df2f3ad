SELECT
    order_item_id,
    tariff.type AS delivery_type,
    tariff.base::DOUBLE AS base_freight_cost,
    (tariff.base * 0.08)::DOUBLE AS fuel_surcharge,
    tariff.fee::DOUBLE AS warehouse_handling_fee,
    sla_days AS sla_target_days,
    0.02::DOUBLE AS sla_penalty_pct_per_day,
    order_date,
    ship_date,
    ship_date + sla_days AS expected_delivery_date,
    if(canceled, NULL, ship_date + coalesce(days_for_shipping_real, 0)) AS actual_delivery_date,
    CASE
        WHEN delivery_status = 'Late delivery' THEN 'In Transit - Late'
        WHEN delivery_status IN ('Advance shipping', 'Shipping on time') THEN 'In Transit - On Time'
        WHEN canceled THEN 'Backordered / Canceled'
        ELSE 'Unknown'
    END AS delivery_stage
FROM lines
