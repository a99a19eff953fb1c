SELECT stock_code, count(*) AS line_count, count(DISTINCT price) AS prices,
       regr_slope(ln(quantity), ln(price)) AS elasticity,
       regr_intercept(ln(quantity), ln(price)) AS intercept,
       CASE WHEN count(DISTINCT quantity) > 1 THEN regr_r2(ln(quantity), ln(price)) END AS r_squared
FROM purchases
WHERE stock_code IS NOT NULL
GROUP BY stock_code
HAVING line_count >= 30 AND prices > 1
