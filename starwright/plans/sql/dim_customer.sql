SELECT row_number() OVER (ORDER BY c.customer_id) AS tk_customer, c.customer_id AS nk_customer_id,
    c.support_rep_id AS nk_employee_id, c.first_name, c.last_name, c.company, c.address AS address_line, c.city,
    c.state_prov, c.country, c.postal_code, c.phone, c.fax, c.email,
    e.first_name AS employee_first_name, e.last_name AS employee_last_name, e.title AS employee_title
FROM latest_customer c LEFT JOIN latest_employee e ON e.employee_id = c.support_rep_id
