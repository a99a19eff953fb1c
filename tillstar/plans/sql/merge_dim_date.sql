SELECT date_id AS id, invoice_date AS date_time, day AS date,
       date_trunc('quarter', min(file_date))::DATE AS first_batch
FROM lines
GROUP BY ALL
