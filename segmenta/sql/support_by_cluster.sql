WITH @common@
SELECT cluster_pred AS cluster,
  round_even(avg(total_atendimentos) * 100.0, 0) / 100.0 AS total_medio,
  round_even(avg(atendimentos_negativos) * 100.0, 0) / 100.0 AS negativos_medio,
  round_even(avg(atendimentos_resolvidos) * 100.0, 0) / 100.0 AS resolvidos_medio
FROM labelled GROUP BY cluster_pred
