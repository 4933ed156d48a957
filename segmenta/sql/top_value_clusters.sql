WITH @common@,
v AS (SELECT cluster_pred AS cluster, round_even(avg(valor_contrato) * 100.0, 0) / 100.0 AS media FROM labelled GROUP BY cluster_pred)
SELECT CAST(row_number() OVER (ORDER BY media DESC NULLS LAST, cluster) AS INTEGER) AS posicao, cluster, media
FROM v ORDER BY media DESC NULLS LAST, cluster LIMIT 3
