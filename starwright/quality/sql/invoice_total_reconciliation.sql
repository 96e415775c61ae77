WITH summed AS (
    SELECT canal_vente, invoice_id, count(*) AS n, sum(unit_price::DECIMAL(28, 2) * quantity) AS exact,
        bool_or(unit_price IS NULL OR quantity IS NULL) AS unpriced
    FROM latest_line WHERE invoice_id IS NOT NULL GROUP BY ALL
)
SELECT canal_vente, invoice_id,
    CASE
        WHEN date_integration IS NULL THEN 'no_invoice'
        WHEN n IS NULL THEN 'no_lines'
        WHEN total IS NULL OR unpriced THEN 'incomplete'
        WHEN total <> exact THEN 'mismatch'
    END AS problem,
    total, coalesce(n, 0) AS lines, coalesce(exact, 0)::DECIMAL(32, 2) AS lines_total,
    (total - lines_total)::DECIMAL(32, 2) AS difference
FROM latest_invoice FULL JOIN summed USING (canal_vente, invoice_id)
WHERE problem IS NOT NULL
