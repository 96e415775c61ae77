SELECT support_rep_id AS nk_employee_id, canal_vente, year(date_)::INTEGER AS year_, e.last_name AS employee_last_name,
    e.title AS employee_title, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_id) AS invoices,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
FROM sales JOIN latest_customer USING (customer_id) LEFT JOIN latest_employee e ON employee_id = support_rep_id
GROUP BY ALL
