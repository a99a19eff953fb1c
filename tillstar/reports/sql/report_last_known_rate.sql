SELECT invoice_id, stock_code, day, alpha_code, amount::DECIMAL(38, 2) AS base_amount,
       q.file_date AS rate_file_date, q.rates, (day - q.file_date)::INT AS age_days,
       round(amount * q.rates, 2) AS local_amount
FROM (SELECT * FROM facts WHERE alpha_code IS NOT NULL AND coalesce(rates, 0) <= 0) AS unpriced
ASOF LEFT JOIN (SELECT * FROM rates WHERE rates.rates > 0) q
  ON alpha_code = q.exchange AND day > q.file_date
