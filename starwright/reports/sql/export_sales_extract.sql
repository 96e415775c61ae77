SELECT canal_vente, invoice_line_id AS nk_invoice_line_id, date_, year(date_)::INTEGER AS year_, quantity, track_name,
    album_title, artist_name, country AS customer_country, amount
FROM sales
JOIN latest_customer USING (customer_id)
JOIN latest_track USING (track_id)
LEFT JOIN latest_album USING (album_id)
LEFT JOIN latest_artist USING (artist_id)
