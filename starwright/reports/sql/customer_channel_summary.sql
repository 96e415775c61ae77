SELECT customer_id AS nk_customer_id,
    count(DISTINCT invoice_id) FILTER (canal_vente = 'web') AS web_invoices,
    count(DISTINCT invoice_id) FILTER (canal_vente = 'magasin') AS store_invoices,
    CASE count(DISTINCT canal_vente) WHEN 0 THEN 'none' WHEN 1 THEN min(canal_vente) ELSE 'both' END AS channels,
    min(date_) AS first_day, max(date_) AS last_day, count(DISTINCT track_id) AS tracks,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM customer_keys LEFT JOIN sales USING (customer_id) GROUP BY customer_id
