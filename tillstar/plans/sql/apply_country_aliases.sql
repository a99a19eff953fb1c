WITH unlisted AS (SELECT * FROM lines ANTI JOIN countries ON entity = market),
aliases AS (
    SELECT market, entity,
           -- DuckDB counts edits in bytes, so each wider character is first given an unused ASCII one.
           levenshtein(translate(market, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(upper(entity), wide, 'abcdefghijklmnopqrstuvwxyz')) AS distance
    FROM (SELECT DISTINCT market FROM unlisted), countries,
    LATERAL (SELECT regexp_replace(market || upper(entity), '[[:ascii:]]', '', 'g') AS wide)
    WHERE distance <= 1
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY distance, entity) = 1
)
SELECT market, exchange AS local_currency, entity, count(*) AS fact_rows,
       coalesce(sum(amount), 0) AS base_total,
       coalesce(sum(round(amount * r.rates, 2)), 0) AS local_total
FROM unlisted
LEFT JOIN aliases USING (market)
LEFT JOIN countries USING (entity)
LEFT JOIN rates r ON exchange = alpha_code AND r.file_date = day
GROUP BY ALL
