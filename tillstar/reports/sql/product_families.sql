WITH RECURSIVE titles AS (
    SELECT stock_code, description, sum(amount) AS amount
    FROM purchases
    WHERE stock_code IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.stock_code AS relative, b.stock_code AS further
    FROM titles a JOIN titles b USING (description)
),
reach(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM titles
    UNION
    SELECT stock_code, further FROM reach JOIN links USING (relative)
)
SELECT stock_code, family_code, count(*) OVER family AS family_size, base_total,
       sum(base_total) OVER family AS family_total
FROM (SELECT stock_code, min(relative) AS family_code FROM reach GROUP BY ALL)
JOIN (SELECT stock_code, sum(amount) AS base_total FROM titles GROUP BY ALL) USING (stock_code)
WINDOW family AS (PARTITION BY family_code)
