SELECT lag(number) OVER w + 1 AS first_missing, number - 1 AS last_missing,
       number - lag(number) OVER w - 1 AS missing_invoices,
       lag(file_date) OVER w AS file_before, file_date AS file_after
FROM (
    SELECT ltrim(invoice_id, 'AC')::BIGINT AS number, min(file_date) AS file_date
    FROM transaction_lines
    WHERE regexp_full_match(invoice_id, '[AC]?[0-9]{1,18}')
    GROUP BY ALL
)
WINDOW w AS (ORDER BY number)
QUALIFY missing_invoices > 0
