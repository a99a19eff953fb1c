WITH corrected AS (
    SELECT exchange, file_date, rates, true AS is_corrected FROM winners
    UNION ALL
    SELECT exchange, file_date, rates, false FROM rates ANTI JOIN winners USING (exchange, file_date)
)
SELECT month, exchange AS local_currency, count(*) AS fact_rows,
       count(*) FILTER (is_corrected) AS corrected_rows, coalesce(sum(amount), 0) AS base_total,
       coalesce(sum(round(amount * r.rates, 2)), 0) AS local_total,
       0::BIGINT AS misdirected, 0::BIGINT AS changed_ids
FROM lines
LEFT JOIN next_countries ON entity = market
LEFT JOIN corrected r ON exchange = alpha_code AND r.file_date = day
GROUP BY month, exchange
