WITH days AS (
    SELECT local_currency, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM facts
    WHERE local_currency IS NOT NULL
    GROUP BY local_currency
),
series AS (
    SELECT local_currency, day, coalesce(sum(amount), 0) AS base_total,
           coalesce(sum(local_amount), 0) AS local_total
    FROM days LEFT JOIN facts USING (local_currency, day)
    GROUP BY ALL
)
SELECT *, sum(base_total) OVER last_7 AS base_7d, sum(local_total) OVER last_7 AS local_7d,
       sum(base_total) OVER last_28 AS base_28d, sum(local_total) OVER last_28 AS local_28d,
       sum(base_total) OVER ytd AS base_ytd, sum(local_total) OVER ytd AS local_ytd
FROM series
WINDOW last_7 AS (PARTITION BY local_currency ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       last_28 AS (PARTITION BY local_currency ORDER BY day RANGE INTERVAL 27 DAY PRECEDING),
       ytd AS (PARTITION BY local_currency, year(day) ORDER BY day)
