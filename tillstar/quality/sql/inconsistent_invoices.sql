SELECT invoice_id, min(day) AS first_day, count(*) AS line_count,
       coalesce(sum(amount), 0) AS base_total,
       concat_ws(',',
           CASE WHEN count(DISTINCT [customer_id]) > 1 THEN 'customer_id' END,
           CASE WHEN count(DISTINCT [market]) > 1 THEN 'market' END,
           CASE WHEN count(DISTINCT day) > 1 THEN 'day' END,
           CASE WHEN bool_or(price > 0 AND if(invoice_id LIKE 'C%', quantity > 0, quantity < 0))
                THEN 'sign' END) AS faults
FROM lines
WHERE invoice_id IS NOT NULL
GROUP BY invoice_id
HAVING faults <> ''
