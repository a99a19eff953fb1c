WITH bought AS (
    SELECT customer_id, stock_code, invoice_date, max(invoice_id) AS invoice_id
    FROM purchases
    GROUP BY ALL
)
SELECT t.invoice_id, t.customer_id, t.stock_code, t.invoice_date, quantity, alpha_code,
       b.invoice_id AS purchase_invoice_id, b.invoice_date AS purchase_date,
       local_amount AS local_refund, round(amount * r.rates, 2) AS local_at_purchase,
       local_refund - local_at_purchase AS fx_difference
FROM (SELECT * FROM facts WHERE price > 0 AND quantity < 0) t
ASOF LEFT JOIN bought b
  ON t.customer_id = b.customer_id AND t.stock_code = b.stock_code
 AND t.invoice_date >= b.invoice_date
LEFT JOIN rates r ON r.exchange = alpha_code AND r.file_date = b.invoice_date::DATE
