WITH @common@
SELECT cluster_pred AS cluster, count(*) AS linhas,
  round_even(100.0 * count(*) / (SELECT count(*) FROM labelled) * 100.0, 0) / 100.0 AS pct
FROM labelled GROUP BY cluster_pred
