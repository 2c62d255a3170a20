SELECT * EXCLUDE (units_rank, cumulative_share) FROM sku_revenue_ranking
ORDER BY revenue_rank, sku, category LIMIT 10
