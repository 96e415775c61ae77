SELECT CAST(earliest AS DATE) AS invoice_date, day(earliest)::INTEGER AS day, month(earliest)::INTEGER AS month,
    year(earliest)::INTEGER AS year_, hour(earliest)::INTEGER AS hour_, dayname(earliest) AS weekday
FROM (
    SELECT min(invoice_date) AS earliest FROM web_invoice WHERE invoice_date IS NOT NULL GROUP BY invoice_date::DATE
)
