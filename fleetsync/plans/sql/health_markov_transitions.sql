SELECT prev_prod AS from_health, prod AS to_health, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY prev_prod) AS share
FROM prod_seq WHERE prev_prod IS NOT NULL GROUP BY 1, 2
