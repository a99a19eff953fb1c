WITH weights AS (
    SELECT local_currency AS exchange, day AS file_date, sum(amount) AS weight
    FROM facts
    WHERE price > 0 AND quantity > 0
    GROUP BY ALL
)
SELECT exchange, date_trunc('month', file_date)::DATE AS month, count(*)::INT AS quoted_days,
       arg_min(r.rates, file_date) AS opening, arg_max(r.rates, file_date) AS closing,
       min(r.rates) AS low, max(r.rates) AS high, avg(r.rates)::DOUBLE AS mean_rate,
       sum(weight * r.rates)::DOUBLE / sum(weight)::DOUBLE AS weighted_rate
FROM rates r LEFT JOIN weights USING (exchange, file_date)
WHERE r.rates > 0
GROUP BY ALL
