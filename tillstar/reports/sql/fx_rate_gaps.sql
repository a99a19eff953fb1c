WITH calendar AS (
    SELECT alpha_code, unnest((SELECT list(run_date) FROM run_dates)) AS day
    FROM (SELECT DISTINCT alpha_code FROM facts WHERE alpha_code IS NOT NULL)
),
uncovered AS (
    SELECT calendar.*, count(exchange) OVER (PARTITION BY alpha_code ORDER BY day) AS covered_so_far
    FROM calendar
    LEFT JOIN rates r ON exchange = alpha_code AND file_date = day AND r.rates > 0
    QUALIFY exchange IS NULL
)
SELECT alpha_code, min(day) AS gap_start, max(day) AS gap_end, count(DISTINCT day)::INT AS gap_days,
       count(date_id) AS fact_rows, coalesce(sum(amount), 0) AS base_total
FROM uncovered LEFT JOIN facts USING (alpha_code, day)
GROUP BY alpha_code, covered_so_far
