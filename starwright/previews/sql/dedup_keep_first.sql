SELECT invoice_date::DATE AS date_, invoice_date, invoice_id FROM web_invoice WHERE invoice_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date_ ORDER BY invoice_date, invoice_id) = 1
