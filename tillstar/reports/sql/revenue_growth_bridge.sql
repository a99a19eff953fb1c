WITH sales AS (
    SELECT stock_code, month, sum(quantity) AS units, sum(amount) AS amount FROM purchases GROUP BY ALL
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM sales),
compared AS (
    SELECT coalesce(s.month, e.month) AS month, s.amount, e.amount AS prior,
           ((e.amount * 100)::HUGEINT * (s.units - e.units) // e.units)::DECIMAL(34, 0) * 0.01 AS volume
    FROM sales s
    FULL JOIN earlier e ON e.month = s.month AND e.stock_code IS NOT DISTINCT FROM s.stock_code
)
SELECT month, coalesce(sum(prior), 0) AS prior_total,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(amount - prior - volume), 0) AS price_effect,
       coalesce(sum(amount) FILTER (prior IS NULL), 0) AS new_products,
       coalesce(-sum(prior) FILTER (amount IS NULL), 0) AS lost_products,
       coalesce(sum(amount), 0) AS base_total,
       month - INTERVAL 1 YEAR < first_sale OR last_day(month) > last_sale AS is_partial
FROM compared, (SELECT min(day) AS first_sale, max(day) AS last_sale FROM purchases)
WHERE last_day(month - INTERVAL 1 YEAR) >= first_sale AND month <= last_sale
GROUP BY month, first_sale, last_sale
