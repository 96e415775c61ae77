WITH changes AS (
    SELECT customer_id, date_integration, [
        first_name, last_name, company, address, city, state_prov, country, postal_code, phone, fax, email,
        support_rep_id::VARCHAR, signed_up
    ] AS content
    FROM customer_per_load
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY date_integration)
),
audit AS (
    SELECT customer_id, min(date_integration) AS first_loaded, max(date_integration) AS last_changed
    FROM changes GROUP BY ALL
)
SELECT customer_id AS nk_customer_id, row_number() OVER (ORDER BY first_loaded, customer_id) AS tk_customer,
    last_name, city, country, email, support_rep_id AS nk_employee_id, first_loaded, last_changed
FROM latest_customer JOIN audit USING (customer_id)
