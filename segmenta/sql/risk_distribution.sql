WITH @common@,
counts AS (SELECT cluster_pred AS cluster, count(*) AS n FROM labelled GROUP BY ALL)
SELECT p.risco_churn, CAST(sum(c.n) AS BIGINT) AS clientes,
  round_even(100.0 * sum(c.n) / (SELECT count(*) FROM labelled) * 100.0, 0) / 100.0 AS pct
FROM counts c JOIN personas_k p ON p.cluster = c.cluster
GROUP BY p.risco_churn
