WITH counted AS (
    SELECT response_id, u.is_current, rate_date, count(good)::INT AS entries,
           (count(*) FILTER (NOT good))::INT AS bad_entries,
           (count(*) FILTER (good AND rates IS NULL))::INT AS null_entries
    FROM usable_responses u LEFT JOIN entries USING (response_id)
    GROUP BY ALL
)
SELECT response_id, request_date,
       CASE WHEN is_current THEN 'current' WHEN NOT is_current THEN 'replaced'
            ELSE 'unusable' END AS status,
       entries, bad_entries, null_entries, rate_date, (request_date - rate_date)::INT AS age_days
FROM fx_responses LEFT JOIN counted USING (response_id)
