WITH daily AS (
    SELECT canal_vente, date_, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
    FROM sales WHERE date_ IS NOT NULL GROUP BY ALL
)
SELECT d.canal_vente, d.date_, dayname(d.date_) AS weekday, d.revenue,
    (sum(e.revenue) FILTER (e.date_ > d.date_ - 7))::DECIMAL(20, 2) AS revenue_7d,
    (sum(e.revenue) FILTER (year(e.date_) = year(d.date_)))::DECIMAL(20, 2) AS revenue_ytd,
    (sum(e.revenue) FILTER (e.date_ = d.date_ - 364))::DECIMAL(20, 2) AS revenue_last_year
FROM daily d JOIN daily e ON e.canal_vente = d.canal_vente AND e.date_ <= d.date_
GROUP BY ALL
