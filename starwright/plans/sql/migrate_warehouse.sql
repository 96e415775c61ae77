WITH
versions AS (
    SELECT tk_track, nk_track_id, start_date, coalesce(lead(start_date) OVER in_order, DATE '2099-12-31') AS end_date,
        CAST(lead(tk_track) OVER in_order IS NULL AS INTEGER) AS is_active
    FROM (
        FROM old_dim_track
        QUALIFY row_number() OVER (
            PARTITION BY tk_track
            ORDER BY nk_track_id DESC, nk_album_id DESC, nk_artist_id DESC, nk_mediatype_id DESC, nk_genre_id DESC,
                track_name DESC, album_title DESC, artist_name DESC, mediatype_name DESC, genre_name DESC,
                track_unitprice DESC, track_bytes DESC, track_milliseconds DESC, composer DESC, album_name DESC,
                start_date DESC
        ) = 1
    )
    WINDOW in_order AS (PARTITION BY nk_track_id ORDER BY start_date, tk_track)
),
customers AS (
    SELECT *, max(old_key) OVER (PARTITION BY nk_customer_id) AS new_key
    FROM (SELECT tk_customer AS old_key, max(nk_customer_id) AS nk_customer_id FROM old_dim_customer GROUP BY ALL)
),
facts AS (
    SELECT *, coalesce(canal_vente, 'web') AS channel FROM old_fact_sales
    QUALIFY row_number() OVER (
        PARTITION BY tk_sales
        ORDER BY tk_track DESC, tk_customer DESC, date_ DESC, nk_invoice_id DESC, nk_invoice_line_id DESC,
            billing_address DESC, billing_city DESC, billing_country DESC, billing_postal_code DESC, amount DESC,
            quantity DESC, canal_vente DESC
    ) = 1
),
linked AS (
    SELECT tk_track, count(DISTINCT nk_playlist_id) AS playlists FROM old_br_playlist_track
    WHERE nk_playlist_id IN (SELECT playlist_id FROM playlist)
    GROUP BY tk_track
)
SELECT tk_sales, channel AS canal_vente, nk_invoice_line_id, tk_track, new_key AS tk_customer, date_, amount,
    nk_customer_id, nk_track_id, start_date, end_date, is_active, coalesce(playlists, 0) AS playlists,
    dayname(date_) AS weekday
FROM facts
JOIN versions USING (tk_track)
JOIN customers ON old_key = facts.tk_customer
LEFT JOIN linked USING (tk_track)
QUALIFY tk_sales = min(tk_sales) OVER (PARTITION BY channel, nk_invoice_line_id)
