WITH extracts AS (SELECT date_integration, NOT bool_or(bad) AS accepted FROM checked_store_rows GROUP BY ALL),
attempts AS (
    SELECT date_integration, table_name, count(bad) AS rows_extracted, count(*) FILTER (bad) AS bad_rows, accepted
    FROM (SELECT *, unnest(['store_invoice', 'store_invoice_line']) AS table_name FROM extracts)
    LEFT JOIN checked_store_rows USING (date_integration, table_name)
    GROUP BY ALL
)
SELECT *, coalesce(last_value(CASE WHEN accepted THEN rows_extracted END IGNORE NULLS) OVER so_far, 0) AS rows_staged
FROM attempts WINDOW so_far AS (PARTITION BY table_name ORDER BY date_integration)
