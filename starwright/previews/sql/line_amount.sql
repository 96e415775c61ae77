SELECT canal_vente, invoice_line_id AS nk_invoice_line_id, unit_price, quantity, amount FROM all_lines
