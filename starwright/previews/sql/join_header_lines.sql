SELECT invoice_line_id AS nk_invoice_line_id, invoice_id AS nk_invoice_id, track_id AS nk_track_id, unit_price,
    quantity, customer_id AS nk_customer_id, invoice_date, billing_address, billing_city, billing_country, billing_postal_code
FROM latest_line JOIN latest_invoice USING (canal_vente, invoice_id) WHERE canal_vente = 'web'
