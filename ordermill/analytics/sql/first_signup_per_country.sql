SELECT country_code, min(signup_date) AS earliest_signup FROM stored_customers GROUP BY ALL
