WITH split AS (
    SELECT invoice_id AS split_id FROM lines GROUP BY ALL HAVING count(DISTINCT file_date) > 1
)
SELECT file_date, day, (file_date - day)::INT AS lag_days, count(*) AS line_count,
       count(DISTINCT invoice_id) AS invoices, count(DISTINCT split_id) AS split_invoices,
       coalesce(sum(amount), 0) AS base_total
FROM lines LEFT JOIN split ON split_id = invoice_id
WHERE file_date <> day
GROUP BY ALL
