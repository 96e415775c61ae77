SELECT row_number() OVER (ORDER BY date_integration, version_no > 1, track_id) AS tk_track, track_id AS nk_track_id,
    track_name, album_id AS nk_album_id, genre_id AS nk_genre_id, unit_price AS track_unitprice,
    start_date, end_date, is_active
FROM price_versions
