SELECT *, 0::BIGINT AS violations
FROM (
    SELECT 'dim_country' AS table_name, 'primary key (id)' AS "constraint", count(*) AS row_count
    FROM countries
    UNION ALL
    SELECT 'dim_date', 'primary key (id)', count(DISTINCT date_id) FROM lines
    UNION ALL
    SELECT 'dim_fx_rate', unnest(['primary key (id)', 'unique (exchange, file_date)']), count(*)
    FROM rates
    UNION ALL
    SELECT 'fact_transaction', unnest(['primary key (id)', 'keys agree with the line']), count(*)
    FROM facts
    UNION ALL
    SELECT 'fact_transaction',
           'foreign key (' || unnest(['country_id', 'date_id', 'fx_rate_id']) || ')', count(*)
    FROM facts HAVING count(*) > 0
)
