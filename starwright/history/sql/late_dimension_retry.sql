WITH runs AS (SELECT DISTINCT date_integration AS run FROM checked_store_rows),
lines AS (
    SELECT *, min(date_integration) OVER line AS first_seen
    FROM line_per_load JOIN runs ON date_integration <= run WHERE canal_vente = 'magasin'
    WINDOW line AS (PARTITION BY run, invoice_line_id) QUALIFY date_integration = max(date_integration) OVER line
),
invoices AS (
    FROM invoice_per_load JOIN runs ON date_integration <= run WHERE canal_vente = 'magasin'
    QUALIFY date_integration = max(date_integration) OVER (PARTITION BY run, invoice_id)
),
tries AS (
    SELECT invoice_line_id, first_seen, l.run, CASE
        WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN NOT EXISTS (FROM track t WHERE t.track_id = l.track_id AND t.date_integration <= l.run)
            THEN 'unknown_track'
        WHEN NOT EXISTS (FROM web_customer c WHERE c.customer_id = i.customer_id AND c.date_integration <= l.run)
            THEN 'unknown_customer'
        ELSE 'loaded'
    END AS result
    FROM lines l LEFT JOIN invoices i ON i.run = l.run AND i.invoice_id = l.invoice_id
),
made AS (
    SELECT *, min(run) FILTER (result = 'loaded') OVER (PARTITION BY invoice_line_id) AS loaded_at
    FROM tries QUALIFY loaded_at IS NULL OR run <= loaded_at
)
SELECT invoice_line_id AS nk_invoice_line_id, first_seen, count(*)::INTEGER AS attempts,
    arg_max(result, run) AS outcome, loaded_at
FROM made GROUP BY ALL
