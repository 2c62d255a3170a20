SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders,
    a.holders AS orders_a, b.holders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM basket_members)
        / (a.holders * b.holders) AS lift
FROM basket_members a JOIN basket_members b USING (order_id)
WHERE a.sku < b.sku GROUP BY a.sku, b.sku, a.holders, b.holders HAVING count(*) >= 3
