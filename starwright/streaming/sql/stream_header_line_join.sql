SELECT invoice_line_id, invoice_id, min(greatest(l.date_integration, i.date_integration)) AS matched_at,
    min(l.date_integration) AS line_at, min(i.date_integration) AS invoice_at, invoice_at > line_at AS waited
FROM store_invoice_line l JOIN store_invoice i USING (invoice_id)
WHERE invoice_line_id IS NOT NULL
    AND i.date_integration BETWEEN l.date_integration - INTERVAL 130 DAYS AND l.date_integration + INTERVAL 130 DAYS
GROUP BY invoice_line_id, invoice_id
