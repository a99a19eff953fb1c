WITH first_tries AS (
    SELECT run_date,
           CASE WHEN run_date NOT IN (SELECT run_date FROM delivered) THEN 'skipped'
                WHEN bool_and(good) THEN 'loaded'
                ELSE 'failed' END AS first_status
    FROM run_dates LEFT JOIN staged ON file_date = run_date
    GROUP BY run_date
),
last_tries AS (
    SELECT run_date, first_status, delivery_id,
           CASE WHEN delivery_id IS NOT NULL THEN 'resent'
                WHEN first_status <> 'skipped' THEN 'first' END AS source
    FROM first_tries LEFT JOIN deliveries_in_force ON file_date = run_date AND first_status <> 'loaded'
),
judged AS (
    SELECT t.*, count(good) AS line_count, count(*) FILTER (NOT good) AS bad,
           coalesce(sum(coalesce(country_rows, 1)) FILTER (good), 0) AS facts,
           coalesce(sum(amount * coalesce(country_rows, 1)) FILTER (good), 0) AS amount,
           CASE WHEN t.source IS NULL THEN 'skipped' WHEN bool_and(good) THEN 'loaded'
                ELSE 'failed' END AS status
    FROM last_tries t
    LEFT JOIN judged_lines l
      ON file_date = run_date AND l.source = t.source AND l.delivery_id IS NOT DISTINCT FROM t.delivery_id
    LEFT JOIN (SELECT entity, count(*)::INT AS country_rows FROM countries GROUP BY ALL) ON entity = market
    GROUP BY run_date, first_status, t.delivery_id, t.source
)
SELECT run_date, first_status, status, delivery_id,
       if(status = 'failed', line_count, 0) AS staged_lines, bad AS bad_lines,
       if(status = 'loaded', facts, 0)::BIGINT AS fact_rows, if(status = 'loaded', amount, 0) AS base_total
FROM judged
