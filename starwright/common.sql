-- Definitions shared by the cross-check statements. DuckDB sorts nulls last in both directions.
WITH
-- Each id's latest row: the greatest stamp, then the other columns in table order.
latest_artist AS (
    FROM artist QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY date_integration DESC, artist_name DESC) = 1
),
latest_album AS (
    FROM album
    QUALIFY row_number() OVER (
        PARTITION BY album_id ORDER BY date_integration DESC, album_title DESC, artist_id DESC
    ) = 1
),
latest_code AS (
    FROM track_code
    QUALIFY row_number() OVER (PARTITION BY code_id, code_kind ORDER BY date_integration DESC, code_name DESC) = 1
),
latest_employee AS (
    FROM employee
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY date_integration DESC, first_name DESC, last_name DESC, title DESC, reports_to DESC
    ) = 1
),
latest_playlist AS (
    FROM playlist
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY date_integration DESC, playlist_name DESC) = 1
),
track_per_load AS (
    FROM track
    QUALIFY row_number() OVER (
        PARTITION BY track_id, date_integration
        ORDER BY track_name DESC, album_id DESC, media_type_id DESC, genre_id DESC, composer DESC,
            track_milliseconds DESC, track_bytes DESC, unit_price DESC
    ) = 1
),
latest_track AS (FROM track_per_load QUALIFY date_integration = max(date_integration) OVER (PARTITION BY track_id)),
customer_per_load AS (
    FROM web_customer
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, date_integration
        ORDER BY first_name DESC, last_name DESC, company DESC, address DESC, city DESC, state_prov DESC, country DESC,
            postal_code DESC, phone DESC, fax DESC, email DESC, support_rep_id DESC, signed_up DESC
    ) = 1
),
latest_customer AS (
    FROM customer_per_load QUALIFY date_integration = max(date_integration) OVER (PARTITION BY customer_id)
),
-- Invoices and lines of both channels.
all_invoices AS (SELECT 'web' AS canal_vente, * FROM web_invoice UNION ALL SELECT 'magasin', * FROM store_invoice),
all_lines AS (
    SELECT *, TRY_CAST(CAST(unit_price AS DECIMAL(28, 2)) * quantity AS DECIMAL(10, 2)) AS amount
    FROM (SELECT 'web' AS canal_vente, * FROM web_invoice_line UNION ALL SELECT 'magasin', * FROM store_invoice_line)
),
invoice_per_load AS (
    FROM all_invoices WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY canal_vente, invoice_id, date_integration
        ORDER BY customer_id DESC, invoice_date DESC, billing_address DESC, billing_city DESC, billing_state DESC,
            billing_country DESC, billing_postal_code DESC, total DESC
    ) = 1
),
latest_invoice AS (
    FROM invoice_per_load QUALIFY date_integration = max(date_integration) OVER (PARTITION BY canal_vente, invoice_id)
),
line_per_load AS (
    FROM all_lines WHERE invoice_line_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY canal_vente, invoice_line_id, date_integration
        ORDER BY invoice_id DESC, track_id DESC, unit_price DESC, quantity DESC
    ) = 1
),
latest_line AS (
    FROM line_per_load QUALIFY date_integration = max(date_integration) OVER (PARTITION BY canal_vente, invoice_line_id)
),
-- The surrogate keys of a first load.
track_keys AS (SELECT track_id, row_number() OVER (ORDER BY track_id) AS tk_track FROM track GROUP BY track_id),
customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS tk_customer FROM web_customer GROUP BY customer_id
),
-- Lines whose invoice, track and customer exist: by the latest rows, and within each store extract.
sales AS (
    SELECT * EXCLUDE (date_integration), CAST(invoice_date AS DATE) AS date_
    FROM latest_line
    JOIN latest_invoice USING (canal_vente, invoice_id)
    JOIN track_keys USING (track_id)
    JOIN customer_keys USING (customer_id)
),
extract_sales AS (
    SELECT *, CAST(invoice_date AS DATE) AS date_
    FROM line_per_load
    JOIN invoice_per_load USING (canal_vente, invoice_id, date_integration)
    JOIN track_keys USING (track_id)
    JOIN customer_keys USING (customer_id)
    WHERE canal_vente = 'magasin'
),
-- The latest rows as the earlier of two runs sees them.
early_track AS (
    FROM track_per_load WHERE date_integration < '2024-02-01'
    QUALIFY date_integration = max(date_integration) OVER (PARTITION BY track_id)
),
early_web_lines AS (
    SELECT * EXCLUDE (date_integration), CAST(invoice_date AS DATE) AS date_
    FROM (
        FROM line_per_load WHERE canal_vente = 'web' AND date_integration < '2024-02-01'
        QUALIFY date_integration = max(date_integration) OVER (PARTITION BY invoice_line_id)
    )
    JOIN (
        FROM invoice_per_load WHERE canal_vente = 'web' AND date_integration < '2024-02-01'
        QUALIFY date_integration = max(date_integration) OVER (PARTITION BY invoice_id)
    ) USING (canal_vente, invoice_id)
),
-- Track versions after those two runs, and after one run per load.
two_run_versions AS (
    SELECT *, row_number() OVER (ORDER BY wave, track_id) AS tk_track,
        coalesce(lead(start_date) OVER (PARTITION BY track_id ORDER BY wave), DATE '2099-12-31') AS end_date,
        CAST(wave = max(wave) OVER (PARTITION BY track_id) AS INTEGER) AS is_active
    FROM (
        SELECT *, 1 AS wave, DATE '2024-02-01' AS start_date FROM early_track
        UNION ALL
        SELECT l.*, CASE WHEN e.track_id IS NULL THEN 2 ELSE 3 END, DATE '2024-08-01'
        FROM latest_track l LEFT JOIN early_track e ON l.track_id = e.track_id
        WHERE e.track_id IS NULL OR l.unit_price IS DISTINCT FROM e.unit_price
    )
),
price_versions AS (
    SELECT *, CAST(row_number() OVER loads AS INTEGER) AS version_no, CAST(date_integration AS DATE) AS start_date,
        coalesce(CAST(lead(date_integration) OVER loads AS DATE), DATE '2099-12-31') AS end_date,
        CAST(lead(date_integration) OVER loads IS NULL AS INTEGER) AS is_active
    FROM (
        SELECT *, lag(unit_price) OVER earlier AS previous_price FROM track_per_load
        WINDOW earlier AS (PARTITION BY track_id ORDER BY date_integration)
        QUALIFY row_number() OVER earlier = 1 OR unit_price IS DISTINCT FROM previous_price
    )
    WINDOW loads AS (PARTITION BY track_id ORDER BY date_integration)
),
links AS (SELECT DISTINCT playlist_id, track_id FROM playlist_track),
current_links AS (
    SELECT DISTINCT playlist_id, track_id FROM playlist_track
    WHERE date_integration = (SELECT max(date_integration) FROM playlist_track)
),
-- Store rows with the staging rules that they break.
checked_store_rows AS (
    SELECT *, duplicate_key OR null_required OR out_of_range OR too_long AS bad
    FROM (
        SELECT 'store_invoice' AS table_name, date_integration, invoice_id AS row_id, invoice_id,
            count(invoice_id) OVER (PARTITION BY date_integration, invoice_id) > 1 AS duplicate_key,
            invoice_id IS NULL OR customer_id IS NULL OR invoice_date IS NULL OR total IS NULL AS null_required,
            coalesce(abs(total) >= 100000000, false) AS out_of_range,
            coalesce(
                length(billing_address) > 70 OR length(billing_postal_code) > 10
                OR greatest(length(billing_city), length(billing_state), length(billing_country)) > 40, false
            ) AS too_long
        FROM store_invoice
        UNION ALL
        SELECT 'store_invoice_line', date_integration, invoice_line_id, invoice_id,
            count(invoice_line_id) OVER (PARTITION BY date_integration, invoice_line_id) > 1,
            invoice_line_id IS NULL OR invoice_id IS NULL OR track_id IS NULL OR unit_price IS NULL OR quantity IS NULL,
            false, false
        FROM store_invoice_line
    )
)
