SELECT market, month,
       (row_number() OVER (PARTITION BY market, month ORDER BY base_total DESC, stock_code))::INT
           AS position,
       stock_code, base_total, units, invoices
FROM (
    SELECT market, month, stock_code, coalesce(sum(amount), 0) AS base_total,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT invoice_id) AS invoices
    FROM lines
    WHERE market IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
