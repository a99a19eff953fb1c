SELECT exchange, base, rates, date, file_date FROM entries WHERE is_current
