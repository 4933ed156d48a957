WITH @common@,
answers AS (
  SELECT * FROM ticket_surveys WHERE protocolo_atendimento IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY protocolo_atendimento ORDER BY respondido_em DESC, pesquisa_id DESC) = 1
),
owners AS (SELECT protocolo_atendimento, min(contrato) AS contrato FROM tickets GROUP BY ALL),
clusters AS (SELECT contrato, min(cluster_pred) AS cluster FROM labelled GROUP BY ALL),
placed AS (
  SELECT c.cluster, nota_satisfacao AS nota, upper(trim(resultado)) AS resultado
  FROM answers JOIN owners USING (protocolo_atendimento) JOIN clusters c USING (contrato)
)
SELECT d.cluster, count(p.cluster) AS respostas, avg(nota) FILTER (nota BETWEEN 1 AND 5) AS nota_media,
  100.0 * count(*) FILTER (resultado = 'RESOLVIDO') / nullif(count(*) FILTER (resultado IN ('RESOLVIDO', 'PARCIAL', 'NAO_RESOLVIDO')), 0) AS pct_resolvido
FROM (SELECT DISTINCT cluster_pred AS cluster FROM labelled) d LEFT JOIN placed p USING (cluster)
GROUP BY d.cluster
