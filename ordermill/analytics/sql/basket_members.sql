-- The different SKUs of each order, with the number of orders that hold each.
SELECT *, count(*) OVER (PARTITION BY sku) AS holders
FROM (SELECT DISTINCT order_id, sku FROM stored_order_items)
