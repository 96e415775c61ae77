WITH sized AS (SELECT *, count(*) OVER (PARTITION BY playlist_id) AS size FROM current_links)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.track_id = b.track_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
