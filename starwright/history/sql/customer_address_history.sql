WITH moves AS (
    FROM customer_per_load
    QUALIFY [address, city, state_prov, country, postal_code] IS DISTINCT FROM
        lag([address, city, state_prov, country, postal_code]) OVER (PARTITION BY customer_id ORDER BY date_integration)
)
SELECT customer_id AS nk_customer_id, (row_number() OVER loads)::INTEGER AS version_no,
    m.address, m.city, m.state_prov, m.country, m.postal_code, l.last_name, l.email,
    m.date_integration::DATE AS start_date,
    coalesce((lead(m.date_integration) OVER loads)::DATE, DATE '2099-12-31') AS end_date,
    (lead(m.date_integration) OVER loads IS NULL)::INTEGER AS is_active
FROM moves m JOIN latest_customer l USING (customer_id)
WINDOW loads AS (PARTITION BY customer_id ORDER BY m.date_integration)
