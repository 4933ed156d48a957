WITH @segments@,
calendar AS (SELECT mes, lag(mes) OVER (ORDER BY mes) AS mes_antes FROM (SELECT DISTINCT mes_referencia AS mes FROM contract_history)),
-- The state of every contract in every month, from its latest snapshot so far.
panel AS (
  SELECT c.mes, s.contrato, s.cluster, coalesce(s.valor_contrato, 0) AS valor
  FROM calendar c JOIN segments s ON s.mes_referencia <= c.mes
  QUALIFY row_number() OVER (PARTITION BY c.mes, s.contrato ORDER BY s.mes_referencia DESC) = 1 AND NOT s.cancelado
),
earlier AS (SELECT c.mes, p.contrato, p.cluster, p.valor FROM calendar c JOIN panel p ON p.mes = c.mes_antes),
pairs AS (
  SELECT mes, p.cluster, p.valor, e.cluster AS cluster_de, e.valor AS valor_de
  FROM (SELECT * FROM panel WHERE mes > (SELECT min(mes) FROM calendar)) p FULL JOIN earlier e USING (mes, contrato)
),
flows AS (
  SELECT mes, cluster, 0 AS inicial, if(cluster_de IS NULL, valor, 0) AS nova, 0 AS perdida, if(cluster_de <> cluster, valor_de, 0) AS entrada, 0 AS saida,
    coalesce(greatest(valor - valor_de, 0), 0) * (cluster_de IS NOT NULL)::int AS aumento,
    coalesce(greatest(valor_de - valor, 0), 0) * (cluster_de IS NOT NULL)::int AS reducao, valor AS final
  FROM pairs WHERE cluster IS NOT NULL
  UNION ALL
  SELECT mes, cluster_de, valor_de, 0, if(cluster IS NULL, valor_de, 0), 0, if(cluster <> cluster_de, valor_de, 0), 0, 0, 0
  FROM pairs WHERE cluster_de IS NOT NULL
)
SELECT mes AS mes_referencia, cluster, sum(inicial) AS receita_inicial, sum(nova) AS nova, sum(perdida) AS perdida, sum(entrada) AS entrada,
  sum(saida) AS saida, sum(aumento) AS aumento, sum(reducao) AS reducao, sum(final) AS receita_final
FROM flows GROUP BY ALL
