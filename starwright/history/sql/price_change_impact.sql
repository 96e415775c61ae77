SELECT v.track_id AS nk_track_id, v.date_integration AS changed_at, v.previous_price AS old_price,
    v.unit_price AS new_price,
    count(*) FILTER (date_ < start_date) AS lines_before,
    coalesce(sum(amount) FILTER (date_ < start_date), 0)::DECIMAL(20, 2) AS revenue_before,
    count(*) FILTER (date_ >= start_date) AS lines_after,
    coalesce(sum(amount) FILTER (date_ >= start_date), 0)::DECIMAL(20, 2) AS revenue_after
FROM price_versions v
LEFT JOIN sales s ON s.canal_vente = 'web' AND s.track_id = v.track_id
    AND date_ BETWEEN start_date - 28 AND start_date + 27
WHERE v.version_no > 1
GROUP BY ALL
