SELECT invoice_id, customer_id, invoice_date, billing_address, billing_city, billing_state, billing_country,
    billing_postal_code, total::DECIMAL(10, 2) AS total, date_integration,
    (SELECT min(w.date_integration) FROM web_invoice w WHERE w.invoice_id = i.invoice_id) AS first_seen,
    date_integration < (SELECT max(date_integration) FROM web_invoice) AS deleted
FROM latest_invoice i WHERE canal_vente = 'web'
