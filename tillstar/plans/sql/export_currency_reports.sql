SELECT local_currency, month, count(*) AS report_rows, coalesce(sum(amount), 0) AS base_total,
       coalesce(sum(local_amount), 0) AS local_total,
       coalesce(sum(length(description)), 0)::BIGINT AS description_characters
FROM facts
WHERE local_currency IS NOT NULL
GROUP BY ALL
