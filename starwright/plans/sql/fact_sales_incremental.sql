SELECT (SELECT count(*) FROM sales WHERE canal_vente = 'web')
        + row_number() OVER (ORDER BY date_integration, invoice_line_id) AS tk_sales,
    tk_track, tk_customer, date_, invoice_id AS nk_invoice_id, invoice_line_id AS nk_invoice_line_id,
    billing_address, billing_city, billing_country, billing_postal_code, amount, quantity, canal_vente,
    NULL::DECIMAL(10, 2) AS unit_price
FROM (FROM extract_sales QUALIFY date_integration = min(date_integration) OVER (PARTITION BY invoice_line_id))
