SELECT invoice_id, local_currency, min(invoice_date) AS invoice_date,
       min(customer_id) AS customer_id, count(*) AS fact_rows,
       count(DISTINCT stock_code) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS base_total, coalesce(sum(local_amount), 0) AS local_total,
       count(*) - count(local_amount) AS unpriced_rows
FROM facts
WHERE invoice_id IS NOT NULL
GROUP BY ALL
