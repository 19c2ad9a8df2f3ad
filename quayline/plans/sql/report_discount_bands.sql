SELECT
    discount_band_key,
    if(
        discount_band_key = 1,
        '0% (No Discount)',
        format('>{}% to {}%', 5 * discount_band_key - 10, 5 * discount_band_key - 5)
    ) AS label,
    sum(net)::DOUBLE AS net_sales,
    sum(earned)::DOUBLE AS profit,
    profit / nullif(net_sales, 0) AS gross_margin_ratio,
    (profit - 2.5 * count(DISTINCT order_id) - sum(0.5 * units + freight)) / nullif(net_sales, 0)
        AS commercial_margin_ratio
FROM report_lines
GROUP BY discount_band_key
