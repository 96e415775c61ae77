SELECT playlist_id AS nk_playlist_id, tk_track FROM links JOIN two_run_versions USING (track_id)
