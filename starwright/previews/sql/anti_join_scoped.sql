WITH loaded AS (
    SELECT invoice_line_id
    FROM (
        FROM line_per_load WHERE canal_vente = 'magasin' AND date_integration < '2024-02-01'
        QUALIFY date_integration = max(date_integration) OVER (PARTITION BY invoice_line_id)
    )
    JOIN (
        FROM invoice_per_load WHERE canal_vente = 'magasin' AND date_integration < '2024-02-01'
        QUALIFY date_integration = max(date_integration) OVER (PARTITION BY invoice_id)
    ) USING (invoice_id)
    WHERE track_id IN (SELECT track_id FROM early_track)
        AND customer_id IN (SELECT customer_id FROM web_customer WHERE date_integration < '2024-02-01')
)
SELECT invoice_line_id AS nk_invoice_line_id, invoice_id AS nk_invoice_id, track_id AS nk_track_id, unit_price, quantity
FROM latest_line ANTI JOIN loaded USING (invoice_line_id) WHERE canal_vente = 'magasin'
