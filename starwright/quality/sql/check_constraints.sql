WITH broken AS (
    SELECT 'store_invoice' AS table_name, date_integration, unnest([
        CASE WHEN invoice_id IS NULL THEN ['invoice_id', 'null_required'] END,
        CASE WHEN customer_id IS NULL THEN ['customer_id', 'null_required'] END,
        CASE WHEN invoice_date IS NULL THEN ['invoice_date', 'null_required'] END,
        CASE WHEN total IS NULL THEN ['total', 'null_required'] END,
        CASE WHEN abs(total) >= 100000000 THEN ['total', 'out_of_range'] END,
        CASE WHEN length(billing_address) > 70 THEN ['billing_address', 'too_long'] END,
        CASE WHEN length(billing_city) > 40 THEN ['billing_city', 'too_long'] END,
        CASE WHEN length(billing_state) > 40 THEN ['billing_state', 'too_long'] END,
        CASE WHEN length(billing_country) > 40 THEN ['billing_country', 'too_long'] END,
        CASE WHEN length(billing_postal_code) > 10 THEN ['billing_postal_code', 'too_long'] END
    ]) AS found
    FROM store_invoice
    UNION ALL
    SELECT 'store_invoice_line', date_integration, unnest([
        CASE WHEN invoice_line_id IS NULL THEN ['invoice_line_id', 'null_required'] END,
        CASE WHEN invoice_id IS NULL THEN ['invoice_id', 'null_required'] END,
        CASE WHEN track_id IS NULL THEN ['track_id', 'null_required'] END,
        CASE WHEN unit_price IS NULL THEN ['unit_price', 'null_required'] END,
        CASE WHEN quantity IS NULL THEN ['quantity', 'null_required'] END
    ])
    FROM store_invoice_line
    UNION ALL
    SELECT table_name, date_integration, [replace(table_name, 'store_', '') || '_id', 'duplicate_key']
    FROM checked_store_rows WHERE duplicate_key
)
SELECT table_name, date_integration, found[1] AS column_name, found[2] AS rule, count(*) AS violations
FROM broken WHERE found IS NOT NULL GROUP BY ALL
