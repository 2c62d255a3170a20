-- The order files' lines that aren't blank, with the values of the well-formed ones.
-- DuckDB also accepts NaN, infinities and trailing commas, so those are sought outside strings.
SELECT file_name, file_line, batch_date, line_text, v IS NULL AS malformed,
    IF(regexp_full_match(v[1], ' *[+-]?\d+ *'), TRY_CAST(v[1] AS BIGINT), NULL) AS order_id,
    IF(regexp_full_match(v[2], ' *[+-]?\d+ *'), TRY_CAST(v[2] AS BIGINT), NULL) AS customer_id,
    nullif(v[3], '') AS order_ts, nullif(v[4], '') AS status,
    IF(regexp_full_match(v[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
        TRY_CAST(TRY_CAST(v[5] AS DECIMAL(30, 2)) AS DECIMAL(12, 2)), NULL) AS total_amount,
    nullif(v[6], '') AS currency
FROM (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            AND NOT regexp_matches(
                regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN json_extract_string(
            regexp_replace(line_text, '(\w"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'),
            ['order_id', 'customer_id', 'order_ts', 'status', 'total_amount', 'currency']) END AS v
    FROM orders_jsonl WHERE NOT regexp_full_match(line_text, '[ \t]*')
)
