SELECT DISTINCT
    surrogate_key([market_key, order_region_key, shipping_mode_key]) AS channel_key,
    market, order_region, shipping_mode, market_key, order_region_key, shipping_mode_key
FROM lines
