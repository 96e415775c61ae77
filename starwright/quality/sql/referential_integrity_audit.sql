-- v is the foreign key, and d the same where it dangles.
FROM (
    SELECT 'album', 'artist_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT artist_id AS v, if(v IN (SELECT t.artist_id FROM artist t), NULL, v) AS d
        FROM album
    )
    UNION ALL SELECT 'track', 'album_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT album_id AS v, if(v IN (SELECT t.album_id FROM album t), NULL, v) AS d
        FROM track
    )
    UNION ALL SELECT 'track', 'genre_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT genre_id AS v, if(v IN (SELECT t.code_id FROM track_code t WHERE code_kind = 'genre'), NULL, v) AS d
        FROM track
    )
    UNION ALL SELECT 'track', 'media_type_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT media_type_id AS v,
            if(v IN (SELECT t.code_id FROM track_code t WHERE code_kind = 'media_type'), NULL, v) AS d
        FROM track
    )
    UNION ALL SELECT 'employee', 'reports_to', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT reports_to AS v, if(v IN (SELECT t.employee_id FROM employee t), NULL, v) AS d
        FROM employee
    )
    UNION ALL SELECT 'web_customer', 'support_rep_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT support_rep_id AS v, if(v IN (SELECT t.employee_id FROM employee t), NULL, v) AS d
        FROM web_customer
    )
    UNION ALL SELECT 'playlist_track', 'playlist_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT playlist_id AS v, if(v IN (SELECT t.playlist_id FROM playlist t), NULL, v) AS d
        FROM playlist_track
    )
    UNION ALL SELECT 'playlist_track', 'track_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT track_id AS v, if(v IN (SELECT t.track_id FROM track t), NULL, v) AS d
        FROM playlist_track
    )
    UNION ALL SELECT 'web_invoice', 'customer_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT customer_id AS v, if(v IN (SELECT t.customer_id FROM web_customer t), NULL, v) AS d
        FROM web_invoice
    )
    UNION ALL SELECT 'store_invoice', 'customer_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT customer_id AS v, if(v IN (SELECT t.customer_id FROM web_customer t), NULL, v) AS d
        FROM store_invoice
    )
    UNION ALL SELECT 'web_invoice_line', 'invoice_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT invoice_id AS v, if(v IN (SELECT t.invoice_id FROM web_invoice t), NULL, v) AS d
        FROM web_invoice_line
    )
    UNION ALL SELECT 'store_invoice_line', 'invoice_id', count(*), count(*) - count(v), count(d), count(DISTINCT d)
    FROM (
        SELECT invoice_id AS v, if(v IN (SELECT t.invoice_id FROM store_invoice t), NULL, v) AS d
        FROM store_invoice_line
    )
    UNION ALL SELECT 'web_invoice_line', 'track_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT track_id AS v, if(v IN (SELECT t.track_id FROM track t), NULL, v) AS d
        FROM web_invoice_line
    )
    UNION ALL SELECT 'store_invoice_line', 'track_id', count(*), count(*) - count(v), count(d), count(DISTINCT d) FROM (
        SELECT track_id AS v, if(v IN (SELECT t.track_id FROM track t), NULL, v) AS d
        FROM store_invoice_line
    )
) audited(table_name, column_name, row_count, null_rows, dangling_rows, dangling_values)
