SELECT *, 0::BIGINT AS dangling
FROM (
    SELECT 'dim_date' AS table_name, count(DISTINCT invoice_date::DATE) AS row_count FROM web_invoice
    UNION ALL SELECT 'dim_playlist', count(DISTINCT playlist_id) FROM playlist
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM web_customer
    UNION ALL SELECT 'dim_track', count(*) FROM two_run_versions
    UNION ALL SELECT 'br_playlist_track', count(*) FROM links JOIN two_run_versions USING (track_id)
    UNION ALL SELECT 'fact_sales', count(*) FROM sales WHERE canal_vente = 'web'
)
