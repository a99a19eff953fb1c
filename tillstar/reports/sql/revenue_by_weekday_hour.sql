SELECT *, base_total::DOUBLE / trading_days AS daily_mean,
       base_total::DOUBLE / (sum(base_total) OVER (PARTITION BY market))::DOUBLE AS share
FROM (
    SELECT market, dayofweek(day)::SMALLINT AS week_day, hour(invoice_date)::SMALLINT AS hour,
           count(DISTINCT invoice_id) AS invoices, count(DISTINCT day) AS trading_days,
           sum(amount) AS base_total
    FROM purchases
    GROUP BY ALL
)
