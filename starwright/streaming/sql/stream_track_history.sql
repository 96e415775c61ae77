SELECT track_id AS nk_track_id, version_no, track_name, unit_price AS track_unitprice, previous_price,
    start_date, end_date, is_active
FROM price_versions
