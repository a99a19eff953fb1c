SELECT file_date, delivery_id, count(*) AS fact_rows, count(local_currency) AS rated_rows,
       coalesce(sum(amount), 0) AS base_total
FROM facts_after_resending
GROUP BY ALL
