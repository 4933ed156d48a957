WITH @common@,
latest AS (
  SELECT * FROM contracts WHERE contrato IS NOT NULL QUALIFY rank() OVER (PARTITION BY contrato ORDER BY last_update DESC) = 1
),
one AS (
  SELECT contrato, min(valor_contrato) AS valor_contrato, min(cidade) AS cidade, min(velocidade) AS velocidade,
    min(tipo_cliente) AS tipo_cliente, min(dia_vencimento) AS dia_vencimento, min(data_criacao_contrato) AS data_criacao_contrato,
    min(data_pedido_cancelamento) AS data_pedido_cancelamento, min(tipo_produto) AS tipo_produto, min(canal_produto) AS canal_produto
  FROM latest GROUP BY contrato
)
SELECT o.*, coalesce(total_atendimentos, 0) AS total_atendimentos, coalesce(atendimentos_negativos, 0) AS atendimentos_negativos,
  coalesce(atendimentos_resolvidos, 0) AS atendimentos_resolvidos, coalesce(teve_atendimento, 0) AS teve_atendimento,
  c.motivo_cancelamento_cancelados AS motivo_cancel_detalhado, c.canal_solicitacao, c.status_solicitacao,
  coalesce((SELECT max((x.data_cancelamento_contrato IS NOT NULL)::int) FROM cancellations x WHERE x.contrato = o.contrato), 0) AS contrato_cancelado
FROM one o LEFT JOIN rollup_m t ON t.contrato = o.contrato LEFT JOIN canc_rollup c ON c.contrato = o.contrato
