WITH members AS (
    SELECT customer_id, date_trunc('month', min(date_))::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM sales WHERE date_ IS NOT NULL GROUP BY customer_id
)
SELECT cohort, date_diff('month', cohort, date_)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM sales JOIN members USING (customer_id) WHERE date_ IS NOT NULL GROUP BY ALL
