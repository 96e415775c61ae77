SELECT invoice_id AS nk_invoice_id, invoice_date, invoice_date::DATE AS date_ FROM latest_invoice
WHERE canal_vente = 'web'
