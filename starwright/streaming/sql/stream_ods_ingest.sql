SELECT date_integration, count(*) AS row_count, count(DISTINCT invoice_line_id) AS distinct_ids,
    coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(unit_price), 0)::DECIMAL(20, 2) AS price_sum
FROM web_invoice_line GROUP BY ALL
