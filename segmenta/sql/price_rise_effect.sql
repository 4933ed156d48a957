WITH @segments@, @outcomes@,
compared AS (
  SELECT mes_referencia, cluster_de AS cluster, valor_contrato > valor_de AS subiu, sai FROM outcomes
  WHERE NOT cancelado AND NOT cancelado_de AND valor_de > 0 AND valor_contrato >= valor_de
),
grupos AS (
  SELECT mes_referencia, cluster, count(*) FILTER (subiu) AS reajustados, count(*) FILTER (subiu AND sai) AS saidas,
    count(*) FILTER (subiu) * avg(sai::int) FILTER (NOT subiu) AS esperadas
  FROM compared GROUP BY ALL HAVING count(*) FILTER (subiu) > 0 AND count(*) FILTER (NOT subiu) > 0
),
both_levels AS (SELECT * FROM grupos UNION ALL SELECT * REPLACE (-1 AS cluster) FROM grupos)
SELECT cluster, sum(reajustados)::bigint AS reajustados, sum(saidas)::bigint AS saidas, sum(esperadas) AS esperadas,
  CASE WHEN sum(esperadas) > 0 THEN sum(saidas) / sum(esperadas) END AS razao
FROM both_levels GROUP BY cluster
