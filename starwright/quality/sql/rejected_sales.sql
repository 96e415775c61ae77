SELECT canal_vente, invoice_line_id AS nk_invoice_line_id, l.invoice_id AS nk_invoice_id, track_id AS nk_track_id,
    customer_id AS nk_customer_id, invoice_date::DATE AS date_, amount,
    CASE
        WHEN i.invoice_id IS NULL THEN 'no_invoice'
        WHEN tk_track IS NULL AND tk_customer IS NULL THEN 'unknown_both'
        WHEN tk_track IS NULL THEN 'unknown_track'
        ELSE 'unknown_customer'
    END AS outcome
FROM latest_line l
LEFT JOIN latest_invoice i USING (canal_vente, invoice_id)
LEFT JOIN track_keys USING (track_id)
LEFT JOIN customer_keys USING (customer_id)
WHERE tk_track IS NULL OR tk_customer IS NULL
UNION ALL
SELECT canal_vente, NULL, invoice_id, track_id, NULL, NULL, amount, 'no_id' FROM all_lines WHERE invoice_line_id IS NULL
