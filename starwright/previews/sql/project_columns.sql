SELECT track_id AS nk_track_id, track_name, album_id AS nk_album_id, media_type_id AS nk_mediatype_id,
    genre_id AS nk_genre_id, composer, track_milliseconds, track_bytes, unit_price AS track_unitprice, date_integration
FROM track
