WITH RECURSIVE items AS (
    SELECT DISTINCT invoice_id, stock_code
    FROM purchases
    WHERE invoice_id IS NOT NULL AND stock_code IS NOT NULL
),
basket_count AS (SELECT count(DISTINCT invoice_id) FROM items),
occurrences(invoice_id, stock_codes) AS (
    SELECT DISTINCT invoice_id, []::TEXT[] FROM items
    UNION ALL
    SELECT invoice_id, list_append(stock_codes, stock_code)
    FROM occurrences JOIN items USING (invoice_id)
    WHERE stock_code > coalesce(stock_codes[-1], '')
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code)
            >= greatest(10, 0.002 * (FROM basket_count))
)
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets,
       count(*) / (FROM basket_count) AS support
FROM occurrences
WHERE len(stock_codes) > 1
GROUP BY stock_codes
