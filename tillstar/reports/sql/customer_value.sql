WITH markets AS (
    SELECT DISTINCT ON (customer_id) customer_id, market AS main_market
    FROM purchases
    WHERE market IS NOT NULL
    GROUP BY customer_id, market
    ORDER BY customer_id, count(*) DESC, market
),
buyers AS (
    SELECT customer_id, min(day) AS first_day, max(day) AS last_day,
           ((SELECT max(day) FROM purchases) - max(day))::INT AS recency_days,
           count(DISTINCT invoice_id) AS invoices, sum(amount) AS gross
    FROM purchases
    GROUP BY customer_id
)
SELECT *, rank() OVER (ORDER BY net DESC) AS net_rank
FROM buyers
JOIN (SELECT customer_id, sum(amount) AS net FROM lines GROUP BY ALL) USING (customer_id)
LEFT JOIN markets USING (customer_id)
