SELECT * EXCLUDE (date_integration) FROM web_invoice_line QUALIFY date_integration = max(date_integration) OVER ()
