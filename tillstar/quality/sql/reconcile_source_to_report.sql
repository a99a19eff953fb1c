WITH sources AS (
    SELECT file_date, count(*) AS staged_lines, count(*) FILTER (NOT good) AS bad_lines,
           coalesce(sum(amount) FILTER (good), 0) AS source_total
    FROM staged
    GROUP BY ALL
),
fates AS (
    SELECT file_date, amount,
           CASE WHEN country_id IS NULL THEN 'no country' WHEN local_currency IS NULL THEN 'no rate'
                ELSE 'report' END AS fate
    FROM facts
)
SELECT file_date, staged_lines, bad_lines,
       count(fate) - (staged_lines - bad_lines) AS fanout_rows,
       count(*) FILTER (fate = 'no country') AS no_country_rows,
       count(*) FILTER (fate = 'no rate') AS no_rate_rows,
       count(*) FILTER (fate = 'report') AS report_rows,
       source_total,
       coalesce(sum(amount), 0) - source_total AS fanout_total,
       coalesce(sum(amount) FILTER (fate = 'no country'), 0) AS no_country_total,
       coalesce(sum(amount) FILTER (fate = 'no rate'), 0) AS no_rate_total,
       coalesce(sum(amount) FILTER (fate = 'report'), 0) AS report_total
FROM sources LEFT JOIN fates USING (file_date)
GROUP BY file_date, staged_lines, bad_lines, source_total
