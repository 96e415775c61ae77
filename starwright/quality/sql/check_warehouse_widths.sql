WITH latest_rows AS (
    SELECT 'artist' AS table_name, artist_id AS row_id, artist_name FROM latest_artist
    UNION ALL BY NAME SELECT 'album' AS table_name, album_id AS row_id, album_title FROM latest_album
    UNION ALL BY NAME SELECT 'track' AS table_name, track_id AS row_id, track_name, composer FROM latest_track
    UNION ALL BY NAME SELECT 'playlist' AS table_name, playlist_id AS row_id, playlist_name FROM latest_playlist
    UNION ALL BY NAME
    SELECT 'web_customer' AS table_name, customer_id AS row_id, first_name, last_name, company, address, city,
        state_prov, country, postal_code, phone, fax, email
    FROM latest_customer
    UNION ALL BY NAME
    SELECT 'web_invoice' AS table_name, invoice_id AS row_id, billing_address, billing_city, billing_country,
        billing_postal_code
    FROM latest_invoice WHERE canal_vente = 'web'
)
SELECT table_name, row_id, column_name,
    CASE
        WHEN column_name = 'composer' THEN 220
        WHEN column_name IN ('artist_name', 'album_title', 'track_name', 'playlist_name', 'address', 'billing_address')
            THEN 200
        WHEN column_name IN ('company', 'email') THEN 100
        WHEN column_name IN ('phone', 'fax') THEN 30
        WHEN column_name IN ('postal_code', 'billing_postal_code') THEN 20
        ELSE 50
    END AS allowed,
    length(content)::INTEGER AS actual
FROM (UNPIVOT latest_rows ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME column_name VALUE content)
WHERE actual > allowed
