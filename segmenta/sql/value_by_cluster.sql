WITH @common@
SELECT cluster_pred AS cluster, round_even(avg(valor_contrato) * 100.0, 0) / 100.0 AS media,
  round_even(quantile_cont(valor_contrato, 0.5) * 100.0, 0) / 100.0 AS mediana,
  round_even(stddev_samp(valor_contrato) * 100.0, 0) / 100.0 AS desvio
FROM labelled GROUP BY cluster_pred
