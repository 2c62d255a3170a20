SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM vw_daily_metrics
