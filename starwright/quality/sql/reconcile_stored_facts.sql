WITH
stored AS (
    SELECT coalesce(canal_vente, 'web') AS canal_vente, nk_invoice_line_id AS invoice_line_id, count(*) AS stored_rows,
        CAST(sum(amount) AS DECIMAL(20, 2)) AS stored_amount, any_value(f) AS fact
    FROM old_fact_sales f
    GROUP BY 1, 2
),
compared AS (
    SELECT *, concat_ws(
        ',',
        CASE WHEN NOT EXISTS (FROM old_dim_track d WHERE d.tk_track = fact.tk_track AND nk_track_id = track_id)
            THEN 'track' END,
        CASE WHEN NOT EXISTS (
            FROM old_dim_customer d WHERE d.tk_customer = fact.tk_customer AND nk_customer_id = customer_id
        ) THEN 'customer' END,
        CASE WHEN fact.date_ IS DISTINCT FROM date_ THEN 'date' END,
        CASE WHEN fact.quantity IS DISTINCT FROM quantity THEN 'quantity' END,
        CASE WHEN fact.amount IS DISTINCT FROM amount THEN 'amount' END
    ) AS mismatches
    FROM stored FULL JOIN sales USING (canal_vente, invoice_line_id)
)
SELECT canal_vente, invoice_line_id AS nk_invoice_line_id,
    CASE WHEN compared.stored_rows IS NULL THEN 'missing' WHEN track_id IS NULL THEN 'extra'
        WHEN compared.stored_rows > 1 THEN 'duplicated' WHEN mismatches <> '' THEN 'differs' END AS problem,
    CASE WHEN problem = 'differs' THEN mismatches END AS differences,
    coalesce(compared.stored_rows, 0) AS stored_rows, stored_amount, amount AS source_amount
FROM compared
WHERE problem IS NOT NULL
