SELECT coalesce(r.rate_id, w.rate_id) AS id, exchange, file_date,
       CASE WHEN w.date IS NULL THEN r.rates ELSE w.rates END AS rates,
       coalesce(w.date, r.date) AS date,
       r.rates AS previous_rates,
       CASE WHEN r.date IS NULL THEN 'inserted'
            WHEN w.date IS NULL OR (w.date = r.date AND w.rates IS NOT DISTINCT FROM r.rates)
                THEN 'kept'
            ELSE 'updated' END AS action
FROM rates r FULL JOIN winners w USING (exchange, file_date)
