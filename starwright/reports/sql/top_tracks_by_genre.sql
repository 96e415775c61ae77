SELECT year_, genre_id AS nk_genre_id,
    (row_number() OVER (PARTITION BY year_, genre_id ORDER BY revenue DESC, track_id))::INTEGER AS place,
    track_id AS nk_track_id, track_name, revenue
FROM (
    SELECT year(date_)::INTEGER AS year_, track_id, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE date_ IS NOT NULL GROUP BY ALL
) JOIN latest_track USING (track_id)
QUALIFY place <= 10
