SELECT canal_vente, outcome, count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT canal_vente, amount, CASE
        WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN tk_track IS NULL AND tk_customer IS NULL THEN 'unknown_both'
        WHEN tk_track IS NULL THEN 'unknown_track'
        WHEN tk_customer IS NULL THEN 'unknown_customer'
        ELSE 'accepted'
    END AS outcome
    FROM latest_line
    LEFT JOIN latest_invoice i USING (canal_vente, invoice_id)
    LEFT JOIN track_keys USING (track_id)
    LEFT JOIN customer_keys USING (customer_id)
    UNION ALL
    SELECT canal_vente, amount, 'no_id' FROM all_lines WHERE invoice_line_id IS NULL
)
GROUP BY ALL
