WITH repeats AS (
    SELECT file_date, amount, count(*) AS copies
    FROM lines
    GROUP BY file_date, invoice_id, stock_code, description, quantity, invoice_date, price,
             customer_id, country, amount
)
SELECT file_date, times_copied, count(*) AS distinct_lines,
       count(*) FILTER (copies % times_copied = 0) / count(*) AS copied_share,
       sum(copies // times_copied * (times_copied - 1))::BIGINT AS excess_lines,
       coalesce(sum(amount * (copies // times_copied * (times_copied - 1))), 0) AS excess_total
FROM repeats
JOIN (SELECT DISTINCT file_date, copies AS times_copied FROM repeats WHERE copies > 1) USING (file_date)
GROUP BY file_date, times_copied
HAVING copied_share >= 0.9
QUALIFY times_copied = max(times_copied) OVER (PARTITION BY file_date)
