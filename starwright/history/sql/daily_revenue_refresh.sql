WITH both_states AS (
    SELECT date_, billing_country, amount, false AS is_new FROM early_web_lines
    WHERE track_id IN (SELECT track_id FROM early_track)
        AND customer_id IN (SELECT customer_id FROM web_customer WHERE date_integration < '2024-02-01')
    UNION ALL
    SELECT date_, billing_country, amount, true FROM sales WHERE canal_vente = 'web'
)
SELECT date_, billing_country, count(*) FILTER (is_new) AS lines,
    coalesce(sum(amount) FILTER (is_new), 0)::DECIMAL(20, 2) AS revenue,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN lines = 0 THEN 'deleted'
        WHEN lines = count(*) FILTER (NOT is_new) AND revenue = coalesce(sum(amount) FILTER (NOT is_new), 0) THEN 'kept'
        ELSE 'updated'
    END AS action
FROM both_states GROUP BY date_, billing_country
