SELECT s.invoice_line_id AS nk_invoice_line_id, s.track_id AS nk_track_id, s.date_, v.version_no,
    v.unit_price AS list_price, s.unit_price, (s.unit_price - v.unit_price)::DECIMAL(11, 2) AS price_gap
FROM sales s JOIN price_versions v ON v.track_id = s.track_id AND (v.version_no = 1 OR v.start_date <= s.date_)
WHERE s.canal_vente = 'web'
QUALIFY v.version_no = max(v.version_no) OVER (PARTITION BY s.invoice_line_id)
