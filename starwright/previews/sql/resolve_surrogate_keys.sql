SELECT invoice_line_id AS nk_invoice_line_id, track_id AS nk_track_id, tk_track, customer_id AS nk_customer_id,
    tk_customer
FROM sales WHERE canal_vente = 'magasin'
