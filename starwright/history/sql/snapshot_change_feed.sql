WITH snapshots AS (FROM line_per_load WHERE canal_vente = 'web'),
steps AS (
    SELECT lag(date_integration) OVER (ORDER BY date_integration) AS earlier, date_integration AS later
    FROM snapshots GROUP BY date_integration QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT invoice_line_id, later,
        CASE
            WHEN a.canal_vente IS NULL THEN 'insert' WHEN b.canal_vente IS NULL THEN 'delete' ELSE 'update'
        END AS change,
        if(b.canal_vente IS NULL, a, b) AS shown,
        concat_ws(',',
            CASE WHEN a.invoice_id IS DISTINCT FROM b.invoice_id THEN 'invoice_id' END,
            CASE WHEN a.track_id IS DISTINCT FROM b.track_id THEN 'track_id' END,
            CASE WHEN a.unit_price IS DISTINCT FROM b.unit_price THEN 'unit_price' END,
            CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END
        ) AS differing
    FROM (FROM snapshots JOIN steps ON date_integration = earlier) a
    FULL JOIN (FROM snapshots JOIN steps ON date_integration = later) b USING (invoice_line_id, later)
)
SELECT invoice_line_id, later AS date_integration, change, shown.invoice_id, shown.track_id, shown.unit_price,
    shown.quantity, CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM compared WHERE change <> 'update' OR differing <> ''
