WITH touched AS (
    SELECT day FROM lines SEMI JOIN deliveries_in_force USING (file_date)
    UNION
    SELECT day FROM facts_after_resending WHERE source = 'resent'
)
SELECT day, local_currency, count(*) AS fact_rows, coalesce(sum(amount), 0) AS base_total,
       coalesce(sum(local_amount), 0) AS local_total, day IN (FROM touched) AS refreshed
FROM facts_after_resending
GROUP BY day, local_currency
