SELECT *, new_local - old_local AS difference
FROM (
    SELECT alpha_code, day, count(*) AS fact_rows, local_currency IS NULL AS newly_rated,
           facts.rates AS old_rates, w.rates AS new_rates,
           coalesce(sum(local_amount), 0) AS old_local,
           coalesce(sum(round(amount * w.rates, 2)), 0) AS new_local
    FROM facts JOIN winners w ON w.exchange = alpha_code AND w.file_date = day
    GROUP BY ALL
)
