WITH held AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY date_integration) AS load_no, date_integration, struct_pack(
        invoice_id, customer_id, invoice_date, billing_address, billing_city, billing_state, billing_country,
        billing_postal_code, total
    ) AS content
    FROM web_invoice
),
stretches AS (
    SELECT content, min(date_integration) AS first_load, max(date_integration) AS last_load, count(*)::INTEGER AS loads
    FROM (SELECT *, load_no - row_number() OVER (PARTITION BY content ORDER BY load_no) AS stretch FROM held)
    GROUP BY content, stretch
)
SELECT unnest(content), first_load, last_load, loads FROM stretches
