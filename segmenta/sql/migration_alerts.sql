WITH @segments@,
moves AS (
  SELECT *, lag(cluster) OVER w AS cluster_de, lag(risco_churn) OVER w AS risco_de
  FROM segments WINDOW w AS (PARTITION BY contrato ORDER BY mes_referencia)
)
SELECT contrato, mes_referencia, cluster_de, cluster AS cluster_para, risco_de, persona, acao_recomendada, valor_contrato
FROM moves WHERE risco_churn = 'ALTO' AND risco_de <> 'ALTO' AND NOT cancelado
