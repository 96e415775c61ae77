WITH RECURSIVE contacts AS (
    SELECT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM latest_customer WHERE contains(email, '@')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM latest_customer
    WHERE length(contact) >= 7
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM latest_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id AS nk_customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
