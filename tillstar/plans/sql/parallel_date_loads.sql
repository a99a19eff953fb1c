SELECT day, count(DISTINCT invoice_date) AS date_rows, count(*) AS fact_rows,
       count(*) AS distinct_ids, coalesce(sum(amount), 0) AS base_total
FROM facts
GROUP BY ALL
