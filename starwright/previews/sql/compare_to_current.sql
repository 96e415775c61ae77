SELECT l.track_id AS nk_track_id, l.unit_price AS track_unitprice, e.unit_price AS active_price,
    CASE
        WHEN e.track_id IS NULL THEN 'new'
        WHEN l.unit_price IS DISTINCT FROM e.unit_price THEN 'changed'
        ELSE 'unchanged'
    END AS change
FROM latest_track l LEFT JOIN early_track e ON e.track_id = l.track_id
