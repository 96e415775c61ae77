WITH RECURSIVE chains(member, manager, path) AS (
    SELECT employee_id, employee_id, [employee_id] FROM latest_employee
    UNION ALL
    SELECT member, boss.employee_id, list_append(path, boss.employee_id)
    FROM chains JOIN latest_employee e ON e.employee_id = manager
    JOIN latest_employee boss ON boss.employee_id = e.reports_to
    WHERE NOT list_contains(path, boss.employee_id)
),
heads AS (SELECT e.employee_id AS manager FROM latest_employee e ANTI JOIN employee b ON b.employee_id = e.reports_to),
depths AS (SELECT member AS manager, (len(path) - 1)::INTEGER AS depth FROM chains SEMI JOIN heads USING (manager)),
own AS (
    SELECT support_rep_id AS member, sum(amount) AS earned
    FROM sales JOIN latest_customer USING (customer_id) WHERE canal_vente = 'web' GROUP BY ALL
)
SELECT manager AS nk_employee_id, depth, count(*) AS team_size,
    coalesce(sum(earned) FILTER (member = manager), 0)::DECIMAL(20, 2) AS own_revenue,
    coalesce(sum(earned), 0)::DECIMAL(20, 2) AS team_revenue
FROM chains LEFT JOIN own USING (member) LEFT JOIN depths USING (manager) GROUP BY ALL
