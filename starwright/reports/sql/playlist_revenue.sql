WITH shares AS (
    SELECT playlist_id, track_id, earned, count(*) OVER (PARTITION BY track_id) AS holders
    FROM links SEMI JOIN playlist USING (playlist_id) SEMI JOIN track USING (track_id)
    LEFT JOIN (SELECT track_id, sum(amount) AS earned FROM sales GROUP BY ALL) USING (track_id)
)
SELECT playlist_id AS nk_playlist_id, playlist_name, count(track_id) AS tracks,
    coalesce(sum(earned), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(earned::DOUBLE / holders), 0) AS allocated_revenue
FROM latest_playlist LEFT JOIN shares USING (playlist_id) GROUP BY ALL
