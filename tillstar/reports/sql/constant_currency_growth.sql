WITH months AS (
    SELECT local_currency, month, sum(amount) AS base_total, sum(local_amount) AS local_total
    FROM facts
    WHERE local_amount IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.base_total AS prior_base, p.local_total AS prior_local,
       CASE WHEN m.base_total > 0 AND m.local_total > 0 AND prior_base > 0 AND prior_local > 0
            THEN m.base_total::DOUBLE / prior_base::DOUBLE END AS sales_factor,
       CASE WHEN sales_factor IS NOT NULL
            THEN m.local_total::DOUBLE / prior_local::DOUBLE END AS local_factor,
       local_factor / sales_factor AS rate_factor
FROM months m
LEFT JOIN months p ON p.local_currency = m.local_currency AND p.month = m.month - INTERVAL 1 YEAR
