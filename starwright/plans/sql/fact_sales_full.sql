SELECT row_number() OVER (ORDER BY invoice_line_id) AS tk_sales, tk_track, tk_customer, date_,
    invoice_id AS nk_invoice_id, invoice_line_id AS nk_invoice_line_id,
    billing_address, billing_city, billing_country, billing_postal_code, amount, quantity, canal_vente, unit_price
FROM sales WHERE canal_vente = 'web'
