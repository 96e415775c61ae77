SELECT playlist_id AS nk_playlist_id, track_id AS nk_track_id, version_no, is_active
FROM links JOIN price_versions USING (track_id)
