SELECT markets.*, entity AS closest_entity,
       -- DuckDB counts edits in bytes, so each wider character is first given an unused ASCII one.
       levenshtein(translate(market, wide, 'abcdefghijklmnopqrstuvwxyz'),
                   translate(upper(entity), wide, 'abcdefghijklmnopqrstuvwxyz'))::INT AS distance
FROM (
    SELECT market, count(*) AS line_count, coalesce(sum(amount), 0) AS base_total,
           min(day) AS first_day, max(day) AS last_day
    FROM lines ANTI JOIN countries ON entity = market
    GROUP BY ALL
) AS markets
LEFT JOIN countries ON market IS NOT NULL AND entity IS NOT NULL,
LATERAL (SELECT regexp_replace(market || upper(entity), '[[:ascii:]]', '', 'g') AS wide)
QUALIFY row_number() OVER (PARTITION BY market ORDER BY distance, entity) = 1
