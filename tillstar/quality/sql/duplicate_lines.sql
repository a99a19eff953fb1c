SELECT invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country,
       count(*) AS copies, count(DISTINCT file_date) AS file_dates,
       min(file_date) AS first_file_date, sum(amount) - min(amount) AS excess_amount
FROM lines
GROUP BY ALL
HAVING count(*) > 1
