WITH additions AS (
    SELECT month, greatest(month, date_trunc('month', file_date)::DATE) AS known_in,
           count(*) AS added_lines, coalesce(sum(amount), 0) AS added_total
    FROM lines
    GROUP BY ALL
)
SELECT *, sum(added_total) OVER so_far AS restated_total,
       sum(if(known_in > month, added_total, 0)) OVER so_far AS since_close
FROM additions
WINDOW so_far AS (PARTITION BY month ORDER BY known_in)
