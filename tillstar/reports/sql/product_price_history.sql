WITH daily AS (
    SELECT DISTINCT ON (stock_code, day) stock_code, day, price
    FROM purchases
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code, day, price
    ORDER BY stock_code, day, count(*) DESC, price DESC
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY day)
            - row_number() OVER (PARTITION BY stock_code, price ORDER BY day) AS run
    FROM daily
)
SELECT stock_code, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY stock_code ORDER BY min(day)) AS valid_to,
       price, count(*)::INT AS selling_days
FROM runs
GROUP BY stock_code, price, run
