WITH @common@,
older AS (SELECT * FROM segment_centroids WHERE model_version = '20240601T020000'),
d2 AS (
  SELECT r.rid, c.cluster,
    CAST((r.faixa_valor IS DISTINCT FROM c.faixa_valor) AS INTEGER) + CAST((r.faixa_aging IS DISTINCT FROM c.faixa_aging) AS INTEGER)
    + CAST((r.regiao IS DISTINCT FROM c.regiao) AS INTEGER) + CAST((r.faixa_velocidade IS DISTINCT FROM c.faixa_velocidade) AS INTEGER)
    + CAST((r.perfil_atendimento IS DISTINCT FROM c.perfil_atendimento) AS INTEGER) + CAST((r.is_churner IS DISTINCT FROM c.is_churner) AS INTEGER)
    + CAST((r.cliente_tipo IS DISTINCT FROM c.cliente_tipo) AS INTEGER) + CAST((r.faixa_vencimento IS DISTINCT FROM c.faixa_vencimento) AS INTEGER)
    + CAST((r.tipo_produto IS DISTINCT FROM c.tipo_produto) AS INTEGER) + CAST((r.canal_produto IS DISTINCT FROM c.canal_produto) AS INTEGER) AS d
  FROM rows_m r, older c
),
b2 AS (SELECT rid, arg_min(cluster, d * 100000 + cluster) AS cluster_b FROM d2 GROUP BY rid),
pairs AS (SELECT l.cluster_pred, b.cluster_b FROM labelled l JOIN b2 b ON b.rid = l.rid),
c AS (SELECT 100.0 * avg(CASE WHEN cluster_pred = cluster_b THEN 1.0 ELSE 0.0 END) AS consistencia FROM pairs)
SELECT consistencia, CASE WHEN consistencia > 90 THEN 'ALTA' WHEN consistencia > 70 THEN 'MODERADA' ELSE 'BAIXA' END AS nivel FROM c
