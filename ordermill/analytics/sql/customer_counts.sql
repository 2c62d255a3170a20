SELECT is_active, count(*) AS customers, count(country_code) AS with_country
FROM stored_customers GROUP BY ALL
