WITH earlier AS (
    SELECT market, count(*) AS facts_before, count(local_currency) AS rated_before
    FROM facts
    GROUP BY ALL
),
later AS (
    SELECT market, count(*) AS facts_after, count(exchange) AS rated_after,
           min(country_id) AS first_country_id
    FROM lines
    LEFT JOIN next_countries ON entity = market
    LEFT JOIN rates r ON exchange = alpha_code AND r.file_date = day
    GROUP BY ALL
)
SELECT later.market, facts_before, facts_after, rated_before, rated_after, first_country_id,
       0::BIGINT AS misdirected
FROM earlier JOIN later ON earlier.market IS NOT DISTINCT FROM later.market
