WITH @common@
SELECT contrato, valor_contrato, cidade, velocidade, tipo_cliente, dia_vencimento, data_criacao_contrato,
  data_pedido_cancelamento, tipo_produto, canal_produto, total_atendimentos, atendimentos_negativos,
  atendimentos_resolvidos, teve_atendimento, motivo_cancel_detalhado, canal_solicitacao, contrato_cancelado
FROM training
