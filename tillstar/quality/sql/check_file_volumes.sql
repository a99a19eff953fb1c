WITH listed AS (
    SELECT TRY_CAST(object_key[19:28] AS DATE) AS file_date FROM source_objects
    WHERE object_key = strftime(file_date, 'transactions/%Y/%Y-%m-%d__transactions.gz')
),
files AS (
    SELECT file_date, count(good) AS line_count FROM listed FULL JOIN staged USING (file_date) GROUP BY ALL
),
compared AS (
    SELECT f.file_date, f.line_count,
           CASE WHEN count(e.line_count) >= 3 THEN median(e.line_count) END AS usual_lines
    FROM files f
    LEFT JOIN files e ON f.file_date - e.file_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY f.file_date, f.line_count
)
SELECT *, line_count / nullif(usual_lines, 0) AS ratio,
       CASE WHEN line_count = 0 THEN 'empty'
            WHEN usual_lines IS NULL THEN 'unknown'
            WHEN ratio < 0.5 THEN 'low'
            WHEN line_count > 2 * usual_lines THEN 'high'
            ELSE 'usual' END AS status
FROM compared
