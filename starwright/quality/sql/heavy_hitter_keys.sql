SELECT table_name, column_name, key_value, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM (
    SELECT 'web_invoice_line', 'track_id', track_id FROM web_invoice_line
    UNION ALL SELECT 'store_invoice_line', 'track_id', track_id FROM store_invoice_line
    UNION ALL SELECT 'web_invoice', 'customer_id', customer_id FROM web_invoice
    UNION ALL SELECT 'store_invoice', 'customer_id', customer_id FROM store_invoice
) examined(table_name, column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
QUALIFY estimated_rows * 100 >= total_rows
