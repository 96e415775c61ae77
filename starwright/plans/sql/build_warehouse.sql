SELECT s.invoice_line_id AS nk_invoice_line_id, s.track_id AS nk_track_id, s.customer_id AS nk_customer_id,
    s.tk_track, s.tk_customer, s.date_, dayname(s.date_) AS weekday, ar.artist_name, g.code_name AS genre_name,
    e.last_name AS employee_last_name,
    (SELECT count(*) FROM links l SEMI JOIN playlist USING (playlist_id) WHERE l.track_id = s.track_id) AS playlists,
    s.amount
FROM sales s
JOIN latest_track t ON t.track_id = s.track_id
JOIN latest_customer c ON c.customer_id = s.customer_id
LEFT JOIN latest_album al ON al.album_id = t.album_id
LEFT JOIN latest_artist ar ON ar.artist_id = al.artist_id
LEFT JOIN latest_code g ON g.code_kind = 'genre' AND g.code_id = t.genre_id
LEFT JOIN latest_employee e ON e.employee_id = c.support_rep_id
WHERE s.canal_vente = 'web'
