-- Without transaction_id, which only has to be unique.
SELECT day AS invoice_date, stock_code, description, 'GBP' AS base_currency, local_currency,
       rates AS local_exchange_rate, quantity AS unit_quantity, price AS base_unit_price,
       round(price::DECIMAL(20, 2) * rates, 2) AS local_unit_price,
       amount AS total_base_price, local_amount AS total_local_price
FROM facts
WHERE local_currency IS NOT NULL AND month = DATE '2010-01-01'
