WITH overall AS (
    SELECT product_name AS name, rank() OVER (ORDER BY round(sum(net), 2) DESC) AS overall_rank
    FROM lines
    GROUP BY product_name
)
SELECT
    market,
    product_name,
    sum(net)::DOUBLE AS net_sales,
    net_sales / nullif(sum(sum(net)) OVER (PARTITION BY market), 0) AS sales_share,
    rank() OVER (PARTITION BY market ORDER BY round(sum(net), 2) DESC) AS sales_rank,
    overall_rank
FROM lines JOIN overall ON product_name IS NOT DISTINCT FROM name
GROUP BY market, product_name, overall_rank
