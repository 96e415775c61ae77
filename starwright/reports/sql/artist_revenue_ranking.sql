SELECT artist_id AS nk_artist_id, artist_name, tracks, revenue, row_number() OVER chart AS place,
    (sum(revenue) OVER chart)::DECIMAL(20, 2) AS running_revenue
FROM (
    SELECT artist_id, count(DISTINCT track_id) AS tracks, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM sales JOIN latest_track USING (track_id) JOIN latest_album USING (album_id)
    WHERE artist_id IS NOT NULL GROUP BY ALL
) LEFT JOIN latest_artist USING (artist_id)
WINDOW chart AS (ORDER BY revenue DESC, artist_id)
