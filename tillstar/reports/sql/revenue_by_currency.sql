SELECT CASE grouping(local_currency, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'currency' ELSE 'all' END AS level,
       local_currency, year, month, count(*) AS fact_rows, count(DISTINCT invoice_id) AS invoices,
       coalesce(sum(amount), 0) AS base_total,
       CASE WHEN grouping(local_currency) = 0 THEN coalesce(sum(local_amount), 0) END AS local_total
FROM (
    SELECT * REPLACE (month(day)::SMALLINT AS month), year(day)::SMALLINT AS year
    FROM facts
    WHERE local_currency IS NOT NULL
)
GROUP BY ROLLUP (local_currency, year, month)
