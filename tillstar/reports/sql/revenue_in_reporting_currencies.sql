WITH quoted AS (SELECT * FROM rates WHERE rates.rates > 0)
SELECT month, reporting_currency, count(q.rates) AS converted_lines,
       coalesce(round(sum(amount * q.rates), 2), 0) AS converted_total,
       count(*) - count(q.rates) AS unconverted_lines,
       coalesce(sum(amount) FILTER (q.rates IS NULL), 0) AS unconverted_base
FROM (
    SELECT month, day, amount,
           unnest((SELECT list(DISTINCT exchange) FROM quoted)) AS reporting_currency
    FROM lines
    WHERE amount IS NOT NULL
)
LEFT JOIN quoted q ON q.exchange = reporting_currency AND q.file_date = day
GROUP BY ALL
