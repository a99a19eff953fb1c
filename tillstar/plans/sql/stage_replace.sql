SELECT run_number, run_date, f[1] AS invoice_id, f[2] AS stock_code, f[3] AS description,
       f[4] AS quantity, f[5] AS invoice_date, f[6] AS price, f[7] AS customer_id, f[8] AS country
FROM (VALUES (1, DATE '2010-11-25'), (2, DATE '2010-11-26'), (3, DATE '2010-11-27'),
             (4, DATE '2010-11-28'), (5, DATE '2010-11-28')) AS runs(run_number, run_date)
JOIN delivered USING (run_date)
JOIN staged ON file_date = run_date
