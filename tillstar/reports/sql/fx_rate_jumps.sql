WITH moves AS (
    SELECT exchange, file_date, r.rates, lag(file_date) OVER w AS previous_file_date,
           lag(r.rates) OVER w AS previous_rates, r.rates::DOUBLE / previous_rates::DOUBLE AS ratio
    FROM rates r
    WHERE r.rates > 0
    WINDOW w AS (PARTITION BY exchange ORDER BY file_date)
)
SELECT m.*, count(date_id) AS fact_rows, coalesce(sum(amount), 0) AS base_total
FROM moves m LEFT JOIN facts ON local_currency = exchange AND day = m.file_date
WHERE m.rates NOT BETWEEN 0.9 * previous_rates::DECIMAL(30, 10)
                      AND 1.1 * previous_rates::DECIMAL(30, 10)
GROUP BY ALL
