WITH runs(start_date, sees_before) AS (
    VALUES (DATE '2024-02-01', TIMESTAMP '2024-02-01'), (DATE '2024-08-01', TIMESTAMP 'infinity')
),
albums AS (
    FROM album JOIN runs ON date_integration < sees_before
    QUALIFY row_number() OVER (
        PARTITION BY start_date, album_id ORDER BY date_integration DESC, album_title DESC, artist_id DESC
    ) = 1
),
artists AS (
    FROM artist JOIN runs ON date_integration < sees_before
    QUALIFY row_number() OVER (PARTITION BY start_date, artist_id ORDER BY date_integration DESC, artist_name DESC) = 1
),
codes AS (
    FROM track_code JOIN runs ON date_integration < sees_before
    QUALIFY row_number() OVER (
        PARTITION BY start_date, code_id, code_kind ORDER BY date_integration DESC, code_name DESC
    ) = 1
)
SELECT v.tk_track, v.track_id AS nk_track_id, v.track_name, al.album_title, ar.artist_name, g.code_name AS genre_name,
    m.code_name AS mediatype_name, v.unit_price AS track_unitprice, v.start_date, v.end_date, v.is_active
FROM two_run_versions v
LEFT JOIN albums al ON al.start_date = v.start_date AND al.album_id = v.album_id
LEFT JOIN artists ar ON ar.start_date = v.start_date AND ar.artist_id = al.artist_id
LEFT JOIN codes g ON g.start_date = v.start_date AND g.code_kind = 'genre' AND g.code_id = v.genre_id
LEFT JOIN codes m ON m.start_date = v.start_date AND m.code_kind = 'media_type' AND m.code_id = v.media_type_id
