WITH sliders AS (
    SELECT
        view_id,
        markets,
        if(list_unique(freight_surcharges) = 1, list_max(freight_surcharges), 0)
            AS freight_surcharge,
        if(list_unique(moq_thresholds) = 1, list_max(moq_thresholds), 0) AS moq_threshold,
        if(list_unique(rebate_shifts) = 1, list_max(rebate_shifts), 0) AS rebate_shift
    FROM report_views
),
seen AS (
    SELECT
        view_id, order_id, net, earned, units, freight,
        bool_or(late) OVER (PARTITION BY view_id, order_id) AS at_risk
    FROM sliders JOIN lines ON coalesce(len(markets), 0) = 0 OR list_contains(markets, market)
)
SELECT
    view_id, freight_surcharge, moq_threshold, rebate_shift,
    coalesce(sum(net), 0)::DOUBLE AS net_sales,
    2.5 * count(DISTINCT order_id)
        + coalesce(sum(0.5 * units + freight * (1 + freight_surcharge)), 0)
        + 25 * count(*) FILTER (moq_threshold > 0 AND units < moq_threshold) AS cost_to_serve,
    net_sales * (if(net_sales > 5e6, 0.05, if(net_sales > 1e6, 0.03, 0.01)) + rebate_shift)
        AS rebate,
    coalesce(sum(earned - if(at_risk, 0.03 * net, 0)), 0) - cost_to_serve - rebate
        AS true_net_profit
FROM sliders LEFT JOIN seen USING (view_id)
GROUP BY view_id, freight_surcharge, moq_threshold, rebate_shift
