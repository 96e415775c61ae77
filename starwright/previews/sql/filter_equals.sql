SELECT track_id AS nk_track_id, version_no, unit_price AS track_unitprice, start_date
FROM price_versions WHERE is_active = 1
