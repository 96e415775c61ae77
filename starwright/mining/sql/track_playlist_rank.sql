WITH RECURSIVE arcs AS (
    SELECT 'p' || playlist_id AS source, 't' || track_id AS target FROM current_links
    UNION ALL
    SELECT 't' || track_id, 'p' || playlist_id FROM current_links
),
nodes AS (SELECT source AS node, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY source),
ranks(iteration, node, score) AS (
    SELECT 0, node, 1::DOUBLE / n FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15::DOUBLE / n + 0.85 * sum(score / degree)
    FROM ranks JOIN nodes USING (node) JOIN arcs ON source = node
    WHERE iteration < 20 GROUP BY iteration, target, n
)
SELECT substr(node, 2)::BIGINT AS nk_track_id, degree AS playlists, score
FROM ranks JOIN nodes USING (node) WHERE iteration = 20 AND node LIKE 't%'
