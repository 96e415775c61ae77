SELECT date_integration, count(*) AS row_count, strftime(date_integration, '%Y-%m-%d %H:%M:%S') AS run_time,
    strftime(date_integration, '%Y-%m-%d') AS run_date
FROM web_invoice_line GROUP BY date_integration
