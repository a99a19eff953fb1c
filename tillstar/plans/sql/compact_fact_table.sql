-- Without data_files, which depends on the cluster.
SELECT month, count(*) AS fact_rows, coalesce(sum(amount), 0) AS base_total,
       min(date_id) AS first_date_id, max(date_id) AS last_date_id,
       count(*) AS kept_ids, 0::BIGINT AS out_of_order
FROM facts
GROUP BY month
