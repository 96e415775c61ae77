SELECT * REPLACE (TIMESTAMP '2024-08-01 08:00:00' AS date_integration)
FROM (FROM web_invoice_line QUALIFY date_integration = max(date_integration) OVER ())
