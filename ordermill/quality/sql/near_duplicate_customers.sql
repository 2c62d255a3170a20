-- DuckDB counts edits in bytes, so this holds for ASCII emails only.
WITH named AS (
    SELECT customer_id, email,
        translate(full_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM stored_customers
)
SELECT a.customer_id, b.customer_id AS other_customer_id, a.email, b.email AS other_email,
    levenshtein(a.email, b.email)::INTEGER AS edit_distance
FROM named a JOIN named b USING (name)
WHERE name <> '' AND a.customer_id < b.customer_id AND edit_distance <= 2
