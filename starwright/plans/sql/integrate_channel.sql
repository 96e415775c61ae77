SELECT canal_vente, invoice_line_id AS nk_invoice_line_id,
    row_number() OVER (ORDER BY canal_vente <> 'web', invoice_line_id) AS tk_sales,
    invoice_id AS nk_invoice_id, tk_track, tk_customer, date_, dayname(date_) AS weekday, billing_country, quantity,
    CASE WHEN canal_vente = 'web' THEN unit_price END AS unit_price, amount
FROM sales
