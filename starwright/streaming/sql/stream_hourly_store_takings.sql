SELECT date_trunc('hour', invoice_date) AS hour_start, dayname(invoice_date) AS weekday, count(*) AS receipts,
    sum(total)::DECIMAL(20, 2) AS takings, max(total)::DECIMAL(10, 2) AS largest
FROM (SELECT DISTINCT invoice_id, invoice_date, total FROM store_invoice)
WHERE invoice_id IS NOT NULL AND invoice_date IS NOT NULL AND abs(total) < 100000000
GROUP BY ALL
