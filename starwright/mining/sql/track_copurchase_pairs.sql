WITH baskets AS (
    SELECT invoice_id, track_id, count(*) OVER (PARTITION BY track_id) AS holding
    FROM sales WHERE canal_vente = 'web' GROUP BY invoice_id, track_id
)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS together, a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) * (SELECT count(DISTINCT invoice_id) FROM baskets) / (a.holding * b.holding) AS lift
FROM baskets a JOIN baskets b ON a.invoice_id = b.invoice_id AND a.track_id < b.track_id
GROUP BY a.track_id, b.track_id, a.holding, b.holding HAVING count(*) >= 3
