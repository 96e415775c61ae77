WITH store_extract AS (
    SELECT date_integration FROM checked_store_rows GROUP BY date_integration
    QUALIFY date_integration = max(date_integration) OVER () AND NOT bool_or(bad)
),
lines AS (
    FROM line_per_load WHERE date_integration = CASE canal_vente
        WHEN 'web' THEN (SELECT max(date_integration) FROM web_invoice_line) ELSE (FROM store_extract) END
),
invoices AS (
    FROM invoice_per_load WHERE date_integration = CASE canal_vente
        WHEN 'web' THEN (SELECT max(date_integration) FROM web_invoice) ELSE (FROM store_extract) END
)
SELECT canal_vente, invoice_date::DATE AS date_, count(*) AS facts, count(DISTINCT customer_id) AS customers,
    count(DISTINCT track_id) AS tracks, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM lines JOIN invoices USING (canal_vente, invoice_id)
WHERE track_id IN (SELECT track_id FROM track QUALIFY date_integration = max(date_integration) OVER ())
    AND customer_id IN (SELECT customer_id FROM web_customer QUALIFY date_integration = max(date_integration) OVER ())
GROUP BY ALL
