SELECT file_date, invoice_id, stock_code, description, quantity, invoice_date, price, customer_id,
       country, count(*) FILTER (source = 'first') AS old_copies,
       count(*) FILTER (source = 'resent') AS new_copies
FROM judged_lines l JOIN deliveries_in_force d USING (file_date)
WHERE good AND (source = 'first' OR l.delivery_id = d.delivery_id)
GROUP BY ALL
HAVING old_copies <> new_copies
