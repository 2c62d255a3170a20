SELECT sku,
    first(sku) OVER (PARTITION BY upper(trim(sku, ' ')) ORDER BY count(*) DESC, sku) AS usual_sku,
    count(*) AS line_count, sum(line_revenue)::DECIMAL(33, 2) AS total_revenue
FROM line_revenue GROUP BY sku QUALIFY sku <> usual_sku
