outcomes AS (
  SELECT *, EXISTS (
      SELECT 1 FROM segments l WHERE l.contrato = s.contrato AND l.cancelado
        AND l.mes_referencia > s.mes_referencia AND l.mes_referencia <= s.mes_referencia + INTERVAL 3 MONTH) AS sai,
    lag(cluster) OVER w AS cluster_de, lag(valor_contrato) OVER w AS valor_de, lag(cancelado) OVER w AS cancelado_de
  FROM segments s
  WINDOW w AS (PARTITION BY contrato ORDER BY mes_referencia)
  QUALIFY mes_referencia <= (SELECT max(mes_referencia) FROM contract_history) - INTERVAL 3 MONTH
)
