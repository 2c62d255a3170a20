-- Every raw order row, as sent and as read.
SELECT batch_date, order_id, customer_id, raw.order_ts AS raw_ts, raw.total_amount AS raw_amount,
    CASE WHEN regexp_full_match(moment, '\d{4}(-\d\d-\d\d|/\d\d/\d\d)'
            || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') AND moment NOT LIKE '0000%'
        THEN TRY_CAST(replace(moment, '/', '-') || CASE WHEN length(moment) = 10 THEN ' 00:00:00Z'
            WHEN regexp_matches(moment[11:], '[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)
    END AS order_ts,
    status,
    CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(TRY_CAST(amount AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) END AS total_amount,
    nullif(currency, '') AS currency,
    coalesce(status IN ('placed', 'shipped', 'cancelled', 'refunded'), false) AS passes
FROM (
    SELECT *, trim(order_ts, ' ') AS moment, trim(total_amount, ' ') AS amount FROM raw_orders
) AS raw
