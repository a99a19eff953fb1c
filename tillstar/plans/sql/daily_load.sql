SELECT id, invoice_id, stock_code, description, quantity, invoice_date, price, customer_id,
       date_id, country_id, alpha_code, CASE WHEN day = file_date THEN rates END AS rates
FROM numbered_facts
WHERE file_date = DATE '2010-11-26'
  AND file_date IN (SELECT run_date FROM delivered)
  AND file_date NOT IN (SELECT file_date FROM staged WHERE NOT good)
