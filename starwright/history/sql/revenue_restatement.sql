WITH loads AS (SELECT DISTINCT date_integration AS known_at FROM web_invoice_line),
lines AS (
    FROM line_per_load JOIN loads ON date_integration <= known_at WHERE canal_vente = 'web'
    QUALIFY date_integration = max(date_integration) OVER (PARTITION BY known_at, invoice_line_id)
),
invoices AS (
    FROM invoice_per_load JOIN loads ON date_integration <= known_at WHERE canal_vente = 'web'
    QUALIFY date_integration = max(date_integration) OVER (PARTITION BY known_at, invoice_id)
),
months AS (
    SELECT known_at, date_trunc('month', invoice_date)::DATE AS month, count(*) AS lines,
        coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM lines l JOIN invoices i USING (known_at, invoice_id)
    WHERE invoice_date IS NOT NULL
        AND EXISTS (FROM track t WHERE t.track_id = l.track_id AND t.date_integration <= l.known_at)
        AND EXISTS (FROM web_customer c WHERE c.customer_id = i.customer_id AND c.date_integration <= l.known_at)
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER (PARTITION BY month ORDER BY known_at))::DECIMAL(20, 2) AS restated_by
FROM months
