SELECT month, market, gross, returned, net - gross - returned AS other, net, buyers,
       (rank() OVER (PARTITION BY month ORDER BY net DESC))::INT AS net_rank
FROM (
    SELECT month, market,
           coalesce(sum(amount) FILTER (price > 0 AND quantity > 0), 0) AS gross,
           coalesce(sum(amount) FILTER (price > 0 AND quantity < 0), 0) AS returned,
           coalesce(sum(amount), 0) AS net,
           count(DISTINCT customer_id) FILTER (price > 0 AND quantity > 0) AS buyers
    FROM lines
    GROUP BY ALL
)
