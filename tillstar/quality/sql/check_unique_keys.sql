SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'dim_date' AS table_name, date_id::TEXT AS key_value
    FROM (SELECT DISTINCT file_date, date_id FROM lines)
    UNION ALL
    SELECT 'dim_fx_rate', exchange || '|' || file_date FROM entries WHERE good
    UNION ALL
    SELECT 'dim_country', entity FROM countries WHERE entity IS NOT NULL
)
GROUP BY ALL
HAVING count(*) > 1
