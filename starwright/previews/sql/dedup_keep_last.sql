SELECT invoice_line_id AS nk_invoice_line_id, invoice_id AS nk_invoice_id, track_id AS nk_track_id, unit_price,
    quantity, date_integration
FROM latest_line WHERE canal_vente = 'magasin'
