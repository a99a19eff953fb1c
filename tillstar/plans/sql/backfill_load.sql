WITH files AS (
    SELECT run_date, count(good) AS staged_lines, count(*) FILTER (NOT good) AS bad_lines
    FROM delivered LEFT JOIN staged ON file_date = run_date
    GROUP BY ALL
),
stored AS (
    SELECT run_date, count(*) AS fact_rows, count(local_currency) AS rated_rows,
           count(DISTINCT date_id) AS invoice_times, sum(amount) AS base_total
    FROM files JOIN facts ON file_date = run_date
    WHERE bad_lines = 0
    GROUP BY ALL
)
SELECT run_date,
       CASE WHEN staged_lines IS NULL THEN 'skipped'
            WHEN staged_lines = 0 OR bad_lines > 0 THEN 'failed'
            ELSE 'loaded' END AS status,
       coalesce(staged_lines, 0) AS staged_lines,
       coalesce(bad_lines, 0) AS bad_lines,
       (SELECT count(*) FROM rates WHERE file_date = run_dates.run_date) AS rate_rows,
       coalesce(fact_rows, 0) AS fact_rows,
       coalesce(rated_rows, 0) AS rated_rows,
       coalesce(invoice_times, 0) AS invoice_times,
       coalesce(base_total, 0) AS base_total
FROM run_dates LEFT JOIN files USING (run_date) LEFT JOIN stored USING (run_date)
