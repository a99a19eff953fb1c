WITH items AS (
    SELECT invoice_id, stock_code, count(*) OVER (PARTITION BY stock_code) AS baskets
    FROM purchases
    WHERE invoice_id IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY invoice_id, stock_code
)
SELECT a.stock_code,
       (row_number() OVER (PARTITION BY a.stock_code ORDER BY count(*) DESC, b.stock_code))::INT
           AS position,
       b.stock_code AS other_code, count(*) AS shared_baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT invoice_id) FROM items) / (a.baskets * b.baskets)
           AS lift
FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.stock_code <> b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
QUALIFY position <= 5
