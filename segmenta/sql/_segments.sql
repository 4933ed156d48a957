snap AS (
  SELECT * FROM contract_history
  QUALIFY row_number() OVER (PARTITION BY contrato, mes_referencia ORDER BY last_update DESC) = 1
),
known AS (
  SELECT s.contrato, s.mes_referencia, count(t.contrato) AS total,
    count(*) FILTER (t.tipo LIKE '%reclamacao%' OR t.tipo LIKE '%problema%') AS negativos
  FROM snap s LEFT JOIN tickets t ON t.contrato = s.contrato AND t.abertura < s.mes_referencia + INTERVAL 1 MONTH
  GROUP BY ALL
),
inputs AS (
  SELECT s.*, k.total, k.negativos, coalesce(upper(s.status) = 'CANCELADO', false) AS cancelado,
    floor((epoch_us(s.mes_referencia + INTERVAL 1 MONTH) - epoch_us(s.data_criacao_contrato)) / 86400000000) / 30.0 AS idade,
    try_cast(nullif(regexp_extract(s.velocidade, '([0-9]+)', 1), '') AS DOUBLE) AS vel
  FROM snap s JOIN known k USING (contrato, mes_referencia)
),
features AS (
  SELECT contrato, mes_referencia, cancelado, valor_contrato,
    CASE WHEN valor_contrato > 0 AND valor_contrato <= 105 THEN 'muito_baixo' WHEN valor_contrato > 105 AND valor_contrato <= 120 THEN 'baixo'
      WHEN valor_contrato > 120 AND valor_contrato <= 135 THEN 'medio' WHEN valor_contrato > 135 AND valor_contrato <= 155 THEN 'alto'
      WHEN valor_contrato > 155 THEN 'muito_alto' ELSE 'desconhecido' END AS faixa_valor,
    CASE WHEN idade > 0 AND idade <= 10 THEN 'muito_novo' WHEN idade > 10 AND idade <= 21 THEN 'novo' WHEN idade > 21 AND idade <= 38 THEN 'medio'
      WHEN idade > 38 AND idade <= 73 THEN 'antigo' WHEN idade > 73 THEN 'muito_antigo' ELSE 'desconhecido' END AS faixa_aging,
    CASE WHEN cidade IN ('CURITIBA', 'Curitiba', 'curitiba') THEN 'curitiba' ELSE 'interior' END AS regiao,
    CASE WHEN vel > 0 AND vel <= 100 THEN 'baixa' WHEN vel > 100 AND vel <= 300 THEN 'media' WHEN vel > 300 AND vel <= 500 THEN 'alta'
      WHEN vel > 500 AND vel <= 700 THEN 'muito_alta' WHEN vel > 700 THEN 'ultra' ELSE 'desconhecido' END AS faixa_velocidade,
    CASE WHEN negativos > 2 THEN 'problematico' WHEN total = 0 THEN 'sem_atendimento' ELSE 'com_atendimento' END AS perfil_atendimento,
    CASE WHEN data_pedido_cancelamento IS NOT NULL THEN 'solicitou_cancel' WHEN cancelado THEN 'cancelado' ELSE 'ativo' END AS is_churner,
    coalesce(tipo_cliente, 'indefinido') AS cliente_tipo,
    CASE WHEN coalesce(dia_vencimento, 15) BETWEEN 1 AND 10 THEN 'inicio_mes' WHEN coalesce(dia_vencimento, 15) BETWEEN 11 AND 20 THEN 'meio_mes'
      WHEN coalesce(dia_vencimento, 15) BETWEEN 21 AND 31 THEN 'fim_mes' ELSE 'desconhecido' END AS faixa_vencimento,
    coalesce(tipo_produto, 'desconhecido') AS tipo_produto, coalesce(canal_produto, 'desconhecido') AS canal_produto
  FROM inputs
),
distances AS (
  SELECT f.contrato, f.mes_referencia, m.cluster,
    (f.faixa_valor <> m.faixa_valor)::int + (f.faixa_aging <> m.faixa_aging)::int + (f.regiao <> m.regiao)::int
    + (f.faixa_velocidade <> m.faixa_velocidade)::int + (f.perfil_atendimento <> m.perfil_atendimento)::int
    + (f.is_churner <> m.is_churner)::int + (f.cliente_tipo <> m.cliente_tipo)::int + (f.faixa_vencimento <> m.faixa_vencimento)::int
    + (f.tipo_produto <> m.tipo_produto)::int + (f.canal_produto <> m.canal_produto)::int AS distancia
  FROM features f, segment_centroids m WHERE m.model_version = (SELECT max(model_version) FROM segment_centroids)
),
nearest AS (
  SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY contrato, mes_referencia ORDER BY distancia, cluster) = 1
),
segments AS (
  SELECT f.*, n.cluster, n.distancia, coalesce(p.persona, 'Cluster ' || n.cluster) AS persona,
    coalesce(p.risco_churn, 'N/A') AS risco_churn, coalesce(p.acao_recomendada, 'N/A') AS acao_recomendada
  FROM features f JOIN nearest n USING (contrato, mes_referencia) LEFT JOIN personas p USING (cluster)
)
