SELECT table_name, date_integration, count(*) AS rows_kept
FROM (
    SELECT 'artist', date_integration FROM latest_artist
    UNION ALL SELECT 'album', date_integration FROM latest_album
    UNION ALL SELECT 'track', date_integration FROM latest_track
    UNION ALL SELECT 'track_code', date_integration FROM latest_code
    UNION ALL SELECT 'employee', date_integration FROM latest_employee
    UNION ALL SELECT 'web_customer', date_integration FROM latest_customer
    UNION ALL SELECT 'playlist', date_integration FROM latest_playlist
    UNION ALL SELECT 'playlist_track', max(date_integration) FROM playlist_track GROUP BY playlist_id, track_id
    UNION ALL SELECT 'web_invoice_line', max(date_integration) FROM web_invoice_line GROUP BY invoice_line_id
    UNION ALL SELECT 'web_invoice', max(date_integration) FROM web_invoice GROUP BY invoice_id
    UNION ALL
    SELECT 'web_invoice', first(date_integration ORDER BY invoice_date, date_integration)
    FROM web_invoice WHERE invoice_date IS NOT NULL GROUP BY invoice_date::DATE
) kept(table_name, date_integration)
GROUP BY ALL
