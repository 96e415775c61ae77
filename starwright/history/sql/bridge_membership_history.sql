WITH loads AS (
    SELECT date_integration, row_number() OVER in_order AS load_no, lead(date_integration) OVER in_order AS next_load
    FROM playlist_track GROUP BY date_integration WINDOW in_order AS (ORDER BY date_integration)
),
held AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY playlist_id, track_id ORDER BY load_no) AS stretch
    FROM (SELECT DISTINCT * FROM playlist_track) JOIN loads USING (date_integration)
)
SELECT playlist_id AS nk_playlist_id, track_id AS nk_track_id, min(date_integration) AS added_at,
    arg_max_null(next_load, load_no) AS removed_at, (removed_at IS NULL)::INTEGER AS is_active
FROM held GROUP BY playlist_id, track_id, stretch
