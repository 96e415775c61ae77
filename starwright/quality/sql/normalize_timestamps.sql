WITH split AS (
    SELECT customer_id, date_integration, signed_up,
        regexp_extract(trim(signed_up, ' '), '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d?):(\d\d)(?::(\d\d))?)?$',
            ['y', 'a', 'b', 'h', 'mi', 's']) AS dashed,
        regexp_extract(trim(signed_up, ' '), '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$',
            ['a', 'b', 'y', 'h', 'mi', 's']) AS slashed
    FROM web_customer
),
parts AS (
    SELECT customer_id, date_integration, signed_up, ('0' || slashed.a)::INTEGER > 12 AS day_first,
        ('0' || dashed.y || slashed.y)::INTEGER AS y, ('0' || dashed.a || slashed.a)::INTEGER AS a,
        ('0' || dashed.b || slashed.b)::INTEGER AS b, ('0' || dashed.h || slashed.h)::INTEGER AS h,
        ('0' || dashed.mi || slashed.mi)::INTEGER AS mi, ('0' || dashed.s || slashed.s)::INTEGER AS s
    FROM split
)
SELECT customer_id, date_integration, signed_up,
    CASE WHEN y > 0 AND h < 24 AND mi < 60 AND s < 60 THEN TRY_CAST(
        printf('%04d-%02d-%02d %02d:%02d:%02d', y, if(day_first, b, a), if(day_first, a, b), h, mi, s) AS TIMESTAMP
    ) END AS parsed,
    parsed::VARCHAR AS rendered,
    CASE WHEN signed_up IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM parts
