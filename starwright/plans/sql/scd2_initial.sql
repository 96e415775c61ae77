SELECT row_number() OVER (ORDER BY t.track_id) AS tk_track, t.track_id AS nk_track_id, t.album_id AS nk_album_id,
    al.artist_id AS nk_artist_id, t.media_type_id AS nk_mediatype_id, t.genre_id AS nk_genre_id,
    t.track_name, al.album_title, ar.artist_name, m.code_name AS mediatype_name, g.code_name AS genre_name,
    t.unit_price AS track_unitprice, t.track_bytes, t.track_milliseconds::BIGINT AS track_milliseconds, t.composer,
    al.album_title AS album_name, DATE '2024-08-01' AS start_date, DATE '2099-12-31' AS end_date, 1 AS is_active
FROM latest_track t
LEFT JOIN latest_album al ON al.album_id = t.album_id
LEFT JOIN latest_artist ar ON ar.artist_id = al.artist_id
LEFT JOIN latest_code g ON g.code_kind = 'genre' AND g.code_id = t.genre_id
LEFT JOIN latest_code m ON m.code_kind = 'media_type' AND m.code_id = t.media_type_id
