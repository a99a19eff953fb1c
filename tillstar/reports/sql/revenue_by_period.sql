SELECT grain, date_trunc(grain, invoice_date) AS period_start, local_currency,
       count(*) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(amount), 0) AS base_total, coalesce(sum(local_amount), 0) AS local_total
FROM facts, unnest(['year', 'month', 'week', 'day', 'hour']) AS grains(grain)
GROUP BY ALL
