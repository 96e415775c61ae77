SELECT DISTINCT invoice_date FROM web_invoice
