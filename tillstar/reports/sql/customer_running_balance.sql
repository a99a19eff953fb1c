SELECT customer_id, invoice_id, invoice_date, row_number() OVER w AS position, base_total,
       sum(base_total) OVER w AS running_total,
       (invoice_date::DATE - lag(invoice_date::DATE) OVER w)::INT AS days_since_previous
FROM (
    SELECT customer_id, invoice_id, min(invoice_date) AS invoice_date,
           coalesce(sum(amount), 0) AS base_total
    FROM lines
    WHERE customer_id IS NOT NULL AND invoice_id IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
