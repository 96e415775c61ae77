SELECT invoice_line_id AS nk_invoice_line_id,
    row_number() OVER (ORDER BY min(date_integration), invoice_line_id) AS tk_sales,
    min(date_integration) AS first_loaded
FROM web_invoice_line GROUP BY invoice_line_id
