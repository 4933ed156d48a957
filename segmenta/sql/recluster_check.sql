WITH @segments@,
months AS (SELECT mes_referencia, count(*) AS contratos, avg(distancia) AS custo_medio FROM segments GROUP BY ALL),
shares AS (
  SELECT m.mes_referencia, c.cluster, count(s.contrato) / m.contratos AS parte
  FROM months m CROSS JOIN (SELECT DISTINCT cluster FROM segments) c
    LEFT JOIN segments s ON s.mes_referencia = m.mes_referencia AND s.cluster = c.cluster
  GROUP BY m.mes_referencia, m.contratos, c.cluster
),
shifts AS (
  SELECT a.mes_referencia, sum(abs(a.parte - b.parte)) / 2 AS desvio
  FROM shares a JOIN shares b ON a.cluster = b.cluster AND b.mes_referencia = (SELECT min(mes_referencia) FROM segments)
  GROUP BY ALL
)
SELECT mes_referencia, contratos, custo_medio, desvio, desvio > 0.1 AS reagrupar FROM months JOIN shifts USING (mes_referencia)
