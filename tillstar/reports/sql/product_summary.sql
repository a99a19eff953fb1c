WITH titles AS (
    SELECT DISTINCT ON (stock_code) stock_code, description
    FROM purchases
    WHERE description IS NOT NULL
    GROUP BY stock_code, description
    ORDER BY stock_code, count(*) DESC, description
),
sales AS (
    SELECT stock_code, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT customer_id) AS buyers,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           sum(quantity)::BIGINT AS units_sold, sum(amount) AS gross
    FROM purchases
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
),
refunds AS (
    SELECT stock_code, -sum(quantity) AS units, sum(amount) AS refunded
    FROM lines
    WHERE price > 0 AND quantity < 0
    GROUP BY ALL
)
SELECT stock_code, description, first_day, last_day, buyers, median_price, units_sold,
       coalesce(units, 0)::BIGINT AS units_returned, gross + coalesce(refunded, 0) AS net_total
FROM sales LEFT JOIN titles USING (stock_code) LEFT JOIN refunds USING (stock_code)
