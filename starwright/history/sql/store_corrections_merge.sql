WITH changes AS (
    SELECT *, (invoice_id, track_id, customer_id, unit_price, quantity, date_) AS content
    FROM extract_sales
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY invoice_line_id ORDER BY date_integration)
)
SELECT invoice_line_id AS nk_invoice_line_id, invoice_id AS nk_invoice_id, track_id AS nk_track_id,
    customer_id AS nk_customer_id, unit_price, quantity, date_, min(date_integration) OVER line AS first_loaded,
    (count(*) OVER line - 1)::INTEGER AS revisions, date_integration AS last_changed
FROM changes WINDOW line AS (PARTITION BY invoice_line_id)
QUALIFY date_integration = max(date_integration) OVER line
