WITH @common@
SELECT cluster_pred AS cluster,
  round_even(100.0 * avg(CASE WHEN is_churner <> 'ativo' THEN 1.0 ELSE 0.0 END) * 100.0, 0) / 100.0 AS taxa_churn
FROM labelled GROUP BY cluster_pred
