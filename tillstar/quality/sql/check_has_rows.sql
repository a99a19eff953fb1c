WITH per_file AS (
    SELECT run_date, run_date IN (SELECT run_date FROM delivered) AS present,
           count(date_id) AS facts, count(DISTINCT date_id) AS times
    FROM run_dates LEFT JOIN facts ON file_date = run_date
    GROUP BY run_date
),
figures(run_date, table_name, source_present, found) AS (
    SELECT run_date, 'dim_country',
           'countries/country_currency.gz' IN (SELECT object_key FROM source_objects),
           (SELECT count(*) FROM countries)
    FROM run_dates
    UNION ALL
    SELECT run_date, 'dim_fx_rate', run_date IN (SELECT request_date FROM usable_responses),
           (SELECT count(*) FROM rates WHERE file_date = run_date)
    FROM run_dates
    UNION ALL
    SELECT run_date, 'dim_date', present, times FROM per_file
    UNION ALL
    SELECT run_date, 'fact_transaction', present, facts FROM per_file
)
SELECT run_date, table_name, source_present, if(source_present, found, 0) AS row_count,
       CASE WHEN NOT source_present THEN 'skipped' WHEN found = 0 THEN 'failed'
            ELSE 'passed' END AS status
FROM figures
