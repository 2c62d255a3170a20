-- Every raw customer row, as sent and as read.
SELECT batch_date, customer_id,
    raw.email AS raw_email, raw.signup_date AS raw_date,
    raw.country_code AS raw_country, raw.is_active AS raw_flag,
    mailbox AS email,
    nullif(full_name, '') AS full_name,
    CASE WHEN regexp_full_match(day, '\d{4}(-\d\d-\d\d|/\d\d/\d\d)'
            || '([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
            || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?)?') AND day NOT LIKE '0000%'
        THEN TRY_CAST(replace(day[:10], '/', '-') AS DATE) END AS signup_date,
    nullif(raw.country_code, '') AS country_code,
    CASE WHEN flag IN ('', 'true', 't', 'yes', 'y', '1') THEN true
        WHEN flag IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active,
    coalesce(regexp_full_match(mailbox, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'), false) AS passes
FROM (
    SELECT *, trim(signup_date, ' ') AS day, lower(trim(coalesce(is_active, ''), ' ')) AS flag,
        regexp_replace(lower(replace(email, chr(304), 'i' || chr(775))),
            '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS mailbox
    FROM raw_customers
) AS raw
