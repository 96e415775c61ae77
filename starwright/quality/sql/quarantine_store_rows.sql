WITH judged AS (
    SELECT *, table_name = 'store_invoice_line' AND NOT EXISTS (
        FROM checked_store_rows i
        WHERE i.table_name = 'store_invoice' AND NOT i.bad
            AND i.invoice_id = r.invoice_id AND i.date_integration = r.date_integration
    ) AS no_invoice
    FROM checked_store_rows r
)
SELECT table_name, date_integration, row_id, concat_ws(',',
    CASE WHEN duplicate_key THEN 'duplicate_key' END, CASE WHEN no_invoice THEN 'no_invoice' END,
    CASE WHEN null_required THEN 'null_required' END, CASE WHEN out_of_range THEN 'out_of_range' END,
    CASE WHEN too_long THEN 'too_long' END
) AS reasons
FROM judged WHERE bad OR no_invoice
