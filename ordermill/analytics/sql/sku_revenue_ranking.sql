SELECT sku, category, sum(quantity)::BIGINT AS total_units_sold,
    sum(line_revenue)::DECIMAL(33, 2) AS total_revenue,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
    rank() OVER (ORDER BY total_units_sold DESC) AS units_rank,
    sum(total_revenue) OVER (ORDER BY total_revenue DESC)
        / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM line_revenue GROUP BY sku, category
