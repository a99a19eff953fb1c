SELECT table_name, month, count(*) AS row_count, count(*) AS distinct_ids,
       sum(rated)::BIGINT AS rated_rows
FROM (
    SELECT 'dim_country' AS table_name, NULL::DATE AS month, NULL::INT AS rated FROM countries
    UNION ALL
    SELECT 'dim_date', month, NULL FROM (SELECT DISTINCT month, invoice_date FROM lines)
    UNION ALL
    SELECT 'dim_fx_rate', date_trunc('month', file_date)::DATE, NULL FROM rates
    UNION ALL
    SELECT 'fact_transaction', month, (local_currency IS NOT NULL)::INT FROM facts
)
GROUP BY ALL
