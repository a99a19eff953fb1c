SELECT file_date, count(*) AS line_count, count(*) - count(f[5]) AS blank_dates,
       count(f[5]) - count(invoice_date) AS unreadable_dates, count(*) = count(invoice_date) AS passed
FROM staged
GROUP BY ALL
