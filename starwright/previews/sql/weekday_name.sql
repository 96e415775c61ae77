SELECT dayname(invoice_date) AS weekday, count(*) AS invoices FROM latest_invoice WHERE canal_vente = 'web' GROUP BY ALL
