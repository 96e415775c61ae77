SELECT DISTINCT invoice_date, day(invoice_date)::INTEGER AS day, month(invoice_date)::INTEGER AS month,
    year(invoice_date)::INTEGER AS year_, hour(invoice_date)::INTEGER AS hour_, dayname(invoice_date) AS weekday
FROM web_invoice
