SELECT country_id, o.entity AS old_entity, o.alpha_code AS old_alpha_code,
       n.entity AS new_entity, n.alpha_code AS new_alpha_code,
       CASE WHEN o.country_id IS NULL THEN 'added'
            WHEN n.country_id IS NULL THEN 'dropped'
            WHEN o.entity IS NOT DISTINCT FROM n.entity
             AND o.alpha_code IS NOT DISTINCT FROM n.alpha_code THEN 'same'
            ELSE 'changed' END AS status,
       count(date_id) AS fact_rows, coalesce(sum(amount), 0) AS base_total
FROM countries o FULL JOIN next_countries n USING (country_id) LEFT JOIN facts USING (country_id)
GROUP BY ALL
