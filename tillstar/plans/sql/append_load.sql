SELECT file_date,
       CASE source WHEN 'first' THEN TIMESTAMP '2011-12-10 07:00:00'
                   ELSE TIMESTAMP '2011-12-11 07:00:00' END AS extracted_at,
       count(*) AS fact_rows, count(*) AS unique_ids, coalesce(sum(amount), 0) AS base_total
FROM all_facts
WHERE source = 'resent' OR (source = 'first' AND file_date IN (SELECT run_date FROM delivered))
GROUP BY ALL
