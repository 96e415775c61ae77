SELECT CASE grouping(billing_country, billing_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    billing_country, billing_city,
    coalesce(sum(amount) FILTER (canal_vente = 'web'), 0)::DECIMAL(20, 2) AS web_revenue,
    coalesce(sum(amount) FILTER (canal_vente = 'magasin'), 0)::DECIMAL(20, 2) AS store_revenue,
    count(DISTINCT customer_id) AS customers
FROM sales GROUP BY ROLLUP (billing_country, billing_city)
