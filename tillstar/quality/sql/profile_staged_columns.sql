WITH cells AS (
    SELECT date_trunc('month', file_date)::DATE AS file_month, column_name, text,
           regexp_matches(text, '[^ \t\r\n]') AS filled
    FROM transaction_lines UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        invoice_id, stock_code, description, quantity, invoice_date, price, customer_id, country))
)
SELECT file_month, column_name, count(*) AS row_count, count(*) - count(text) AS "nulls",
       count(*) FILTER (text = '') AS empties,
       count(*) FILTER (text <> '' AND NOT filled) AS white_space,
       count(*) FILTER (filled AND (text LIKE ' %' OR text LIKE '% ')) AS padded,
       count(DISTINCT text) FILTER (filled) AS distinct_values,
       (max(length(text)) FILTER (filled))::INT AS max_length
FROM cells
GROUP BY ALL
