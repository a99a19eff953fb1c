SELECT *, (minor_unit_total - two_place_total)::DECIMAL(38, 4) AS difference
FROM (
    SELECT day, local_currency, if(minor_unit BETWEEN 0 AND 4, minor_unit, 2)::SMALLINT AS places,
           count(*) AS fact_rows,
           sum(CASE minor_unit WHEN 0 THEN round(amount * rates, 0)::DECIMAL(38, 4)
                               WHEN 1 THEN round(amount * rates, 1)::DECIMAL(38, 4)
                               WHEN 3 THEN round(amount * rates, 3)::DECIMAL(38, 4)
                               WHEN 4 THEN round(amount * rates, 4)::DECIMAL(38, 4)
                               ELSE local_amount::DECIMAL(38, 4) END) AS minor_unit_total,
           sum(local_amount) AS two_place_total
    FROM facts
    WHERE local_amount IS NOT NULL
    GROUP BY ALL
)
