SELECT id, country_id, date_id, rate_id AS fx_rate_id, invoice_id, stock_code, description,
       quantity, invoice_date, price, customer_id, local_currency, rates
FROM numbered_facts
