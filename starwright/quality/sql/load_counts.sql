WITH distinct_rows(table_name, date_integration, id, copies) AS (
    SELECT 'artist', date_integration, [artist_id::VARCHAR], count(*) FROM artist t GROUP BY 2, 3, t
    UNION ALL SELECT 'album', date_integration, [album_id::VARCHAR], count(*) FROM album t GROUP BY 2, 3, t
    UNION ALL SELECT 'track', date_integration, [track_id::VARCHAR], count(*) FROM track t GROUP BY 2, 3, t
    UNION ALL SELECT 'track_code', date_integration, [code_id::VARCHAR, code_kind::VARCHAR], count(*)
        FROM track_code t GROUP BY 2, 3, t
    UNION ALL SELECT 'employee', date_integration, [employee_id::VARCHAR], count(*) FROM employee t GROUP BY 2, 3, t
    UNION ALL SELECT 'web_customer', date_integration, [customer_id::VARCHAR], count(*)
        FROM web_customer t GROUP BY 2, 3, t
    UNION ALL SELECT 'playlist', date_integration, [playlist_id::VARCHAR], count(*) FROM playlist t GROUP BY 2, 3, t
    UNION ALL SELECT 'playlist_track', date_integration, [playlist_id::VARCHAR, track_id::VARCHAR], count(*)
        FROM playlist_track t GROUP BY 2, 3, t
    UNION ALL SELECT 'web_invoice', date_integration, [invoice_id::VARCHAR], count(*)
        FROM web_invoice t GROUP BY 2, 3, t
    UNION ALL SELECT 'web_invoice_line', date_integration, [invoice_line_id::VARCHAR], count(*)
        FROM web_invoice_line t GROUP BY 2, 3, t
),
ids AS (
    SELECT table_name, date_integration, id, sum(copies) AS n, count(*) AS variants FROM distinct_rows GROUP BY ALL
),
grid AS (
    SELECT date_integration, unnest([
        'artist', 'album', 'track', 'track_code', 'employee', 'web_customer', 'playlist', 'playlist_track',
        'web_invoice', 'web_invoice_line'
    ]) AS table_name
    FROM (SELECT DISTINCT date_integration FROM ids)
),
counted AS (
    SELECT table_name, date_integration, coalesce(sum(n), 0)::BIGINT AS row_count, count(id) AS distinct_ids,
        coalesce(sum(n - variants), 0)::BIGINT AS repeated_rows, count(*) FILTER (variants > 1) AS conflicting_ids
    FROM grid LEFT JOIN ids USING (table_name, date_integration) GROUP BY ALL
)
SELECT *, row_count = 0 AS missing,
    CASE WHEN row_count > 0
        THEN row_count - lag(row_count) OVER (PARTITION BY table_name, row_count > 0 ORDER BY date_integration)
    END AS row_change
FROM counted
