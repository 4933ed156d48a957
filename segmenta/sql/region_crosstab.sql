WITH @common@,
clusters AS (SELECT DISTINCT cluster_pred AS cluster FROM labelled),
regions AS (SELECT DISTINCT regiao FROM labelled),
cells AS (SELECT cluster_pred AS cluster, regiao, count(*) AS n FROM labelled GROUP BY ALL),
totals AS (SELECT cluster_pred AS cluster, count(*) AS t FROM labelled GROUP BY ALL)
SELECT k.cluster, r.regiao, 100.0 * coalesce(c.n, 0) / t.t AS pct
FROM clusters k CROSS JOIN regions r
JOIN totals t ON t.cluster = k.cluster
LEFT JOIN cells c ON c.cluster = k.cluster AND c.regiao = r.regiao
