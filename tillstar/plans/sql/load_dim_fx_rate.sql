SELECT rate_id AS id, exchange, base, rates, date::TIMESTAMP AS date,
       file_date::TIMESTAMP AS file_date
FROM rates
