WITH loaded AS (
    SELECT canal_vente, invoice_line_id, 1 AS run
    FROM early_web_lines SEMI JOIN track USING (track_id) SEMI JOIN web_customer USING (customer_id)
    UNION ALL
    SELECT canal_vente, invoice_line_id, CASE canal_vente WHEN 'web' THEN 3 ELSE 2 END FROM sales
),
issued AS (
    SELECT canal_vente, invoice_line_id, min(run) AS first_run,
        row_number() OVER (ORDER BY min(run), invoice_line_id) AS tk_sales
    FROM loaded GROUP BY canal_vente, invoice_line_id
)
SELECT canal_vente, invoice_line_id AS nk_invoice_line_id, track_id AS nk_track_id, customer_id AS nk_customer_id,
    quantity, date_, first_run, tk_sales, CASE WHEN first_run < 3 THEN tk_sales END AS tk_before
FROM sales JOIN issued USING (canal_vente, invoice_line_id)
