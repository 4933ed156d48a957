WITH @segments@,
moves AS (
  SELECT mes_referencia, lag(cluster) OVER (PARTITION BY contrato ORDER BY mes_referencia) AS cluster_de, cluster AS cluster_para
  FROM segments
),
pairs AS (SELECT *, count(*) AS contratos FROM moves WHERE cluster_de IS NOT NULL GROUP BY ALL)
SELECT *, 100.0 * contratos / sum(contratos) OVER (PARTITION BY mes_referencia, cluster_de) AS pct FROM pairs
