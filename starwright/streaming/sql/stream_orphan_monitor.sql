SELECT date_integration, count(*) AS lines, count(*) FILTER (track_id IS NULL) AS no_track,
    count(track_id) FILTER (catalogued IS NULL) AS unknown_track,
    count(*) FILTER (catalogued > date_integration) AS early_track,
    no_track + unknown_track + early_track > 0 AS warning
FROM store_invoice_line
LEFT JOIN (SELECT track_id, min(date_integration) AS catalogued FROM track GROUP BY ALL) USING (track_id)
GROUP BY date_integration
