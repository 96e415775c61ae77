SELECT track_id AS nk_track_id, v.start_date, l.date_integration < (SELECT max(date_integration) FROM track) AS deleted,
    concat_ws(',',
        CASE WHEN v.track_name IS DISTINCT FROM l.track_name THEN 'track_name' END,
        CASE WHEN v.album_id IS DISTINCT FROM l.album_id THEN 'album_id' END,
        CASE WHEN v.media_type_id IS DISTINCT FROM l.media_type_id THEN 'media_type_id' END,
        CASE WHEN v.genre_id IS DISTINCT FROM l.genre_id THEN 'genre_id' END,
        CASE WHEN v.composer IS DISTINCT FROM l.composer THEN 'composer' END,
        CASE WHEN v.track_milliseconds IS DISTINCT FROM l.track_milliseconds THEN 'track_milliseconds' END,
        CASE WHEN v.track_bytes IS DISTINCT FROM l.track_bytes THEN 'track_bytes' END
    ) AS stale_columns
FROM price_versions v JOIN latest_track l USING (track_id)
WHERE v.is_active = 1 AND (deleted OR stale_columns <> '')
