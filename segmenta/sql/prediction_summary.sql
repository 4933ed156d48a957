WITH @common@,
total AS (SELECT count(*) AS t FROM labelled)
SELECT 'cluster' AS dimensao, CAST(cluster_pred AS VARCHAR) AS grupo, persona, count(*) AS clientes,
  round_even(100.0 * count(*) / (SELECT t FROM total) * 100.0, 0) / 100.0 AS pct
FROM labelled GROUP BY cluster_pred, persona
UNION ALL
SELECT 'risco', risco_churn, CAST(NULL AS VARCHAR), count(*),
  round_even(100.0 * count(*) / (SELECT t FROM total) * 100.0, 0) / 100.0
FROM labelled GROUP BY risco_churn
