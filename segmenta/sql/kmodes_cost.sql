WITH @common@
SELECT c.cluster, CAST(coalesce(count(b.rid), 0) AS BIGINT) AS linhas, CAST(coalesce(sum(b.distancia), 0) AS BIGINT) AS custo
FROM cents c LEFT JOIN best b ON b.cluster = c.cluster
GROUP BY c.cluster
