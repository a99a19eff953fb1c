SELECT market, country_rows, count(*) AS line_count, coalesce(sum(amount), 0) AS base_total,
       count(*) * (country_rows - 1) AS extra_facts,
       coalesce(sum(amount * (country_rows - 1)), 0) AS extra_total
FROM lines
JOIN (SELECT entity, count(*) AS country_rows FROM countries GROUP BY ALL) ON entity = market
WHERE country_rows > 1
GROUP BY market, country_rows
