SELECT run_date, count(*) AS staged_lines, count(*) FILTER (NOT good) AS bad_lines
FROM delivered JOIN staged ON file_date = run_date
GROUP BY run_date
HAVING bad_lines > 0
