SELECT unnest([2, 3]) AS load_number, *
FROM (
    SELECT month, market, count(*) AS line_count, coalesce(sum(amount), 0) AS base_total
    FROM lines
    GROUP BY ALL
)
