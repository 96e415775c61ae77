SELECT canal_vente, date_trunc('month', date_)::DATE AS month, genre_id AS nk_genre_id, code_name AS genre_name,
    count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM sales JOIN latest_track USING (track_id) LEFT JOIN latest_code ON code_kind = 'genre' AND code_id = genre_id
GROUP BY ALL
