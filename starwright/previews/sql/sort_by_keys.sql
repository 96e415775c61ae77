SELECT playlist_id AS nk_playlist_id, playlist_name, date_integration FROM playlist
ORDER BY playlist_id, date_integration
