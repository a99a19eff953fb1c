SELECT run_date, landed_at IS NOT NULL AS present, landed_at,
       landed_at <= run_date + INTERVAL 31 HOUR AS on_time, count(file_date) AS line_count
FROM run_dates
LEFT JOIN delivered USING (run_date)
LEFT JOIN transaction_lines ON file_date = delivered.run_date
GROUP BY ALL
