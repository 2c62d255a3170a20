SELECT DISTINCT ON (order_id) order_id, customer_id, instant AS order_ts, status, total_amount,
    rpad(currency, 3, ' ') AS currency, batch_date
FROM (
    SELECT *, trim(order_ts, ' ') AS moment,
        CASE WHEN regexp_full_match(moment, '\d{4}(-\d\d-\d\d|/\d\d/\d\d)'
                || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') AND moment NOT LIKE '0000%'
            THEN TRY_CAST(replace(moment, '/', '-') || CASE
                WHEN length(moment) = 10 THEN ' 00:00:00Z'
                WHEN regexp_matches(moment[11:], '[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
        END AS instant
    FROM order_lines
) AS sent
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND instant IS NOT NULL
    AND total_amount IS NOT NULL AND length(rtrim(sent.currency, ' ')) <= 3
    AND status IN ('placed', 'shipped', 'cancelled', 'refunded')
ORDER BY batch_date, file_name, file_line
