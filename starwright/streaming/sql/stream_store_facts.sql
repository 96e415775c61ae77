WITH first_usable AS (
    SELECT l.*, i.customer_id, i.invoice_date
    FROM line_per_load l
    JOIN latest_invoice i USING (canal_vente, invoice_id)
    SEMI JOIN track USING (track_id)
    SEMI JOIN web_customer USING (customer_id)
    WHERE canal_vente = 'magasin'
    QUALIFY l.date_integration = min(l.date_integration) OVER (PARTITION BY invoice_line_id)
)
SELECT invoice_line_id AS nk_invoice_line_id,
    row_number() OVER (ORDER BY date_integration, invoice_line_id) AS tk_sales,
    canal_vente, invoice_id AS nk_invoice_id, track_id AS nk_track_id, customer_id AS nk_customer_id, quantity, amount,
    invoice_date::DATE AS date_, date_integration AS loaded_at
FROM first_usable
