SELECT 'vw_daily_metrics' AS view_name, count(*) AS row_count,
    coalesce(sum(total_revenue), 0)::DECIMAL(38, 2) AS measure_total
FROM vw_daily_metrics
UNION ALL
SELECT 'vw_top_customers', count(*), coalesce(sum(lifetime_spend), 0) FROM vw_top_customers
UNION ALL
SELECT 'vw_top_skus', count(*), coalesce(sum(total_revenue), 0) FROM vw_top_skus
UNION ALL
SELECT 'vw_dq_duplicate_emails', count(*), coalesce(sum(n), 0)::DECIMAL(38, 2)
FROM (SELECT count(*) AS n FROM stored_customers GROUP BY email HAVING n > 1)
UNION ALL
SELECT 'vw_dq_orphan_orders', count(*), coalesce(sum(total_amount), 0)
FROM stored_orders ANTI JOIN stored_customers USING (customer_id)
