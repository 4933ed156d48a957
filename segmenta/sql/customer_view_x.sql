WITH @common@
SELECT contrato, motivo_cancelamento, valor_contrato, aging_meses, velocidade_num, regiao, faixa_valor, faixa_aging,
  faixa_velocidade, faixa_vencimento, cliente_tipo, total_atendimentos, atendimentos_negativos, atendimentos_resolvidos,
  tempo_medio_resolucao, total_protocolos, taxa_resolucao, taxa_atendimentos_negativos, perfil_atendimento,
  tem_cancelamento, tem_solicitacao, motivo_cancelamento_cancelados, canal_solicitacao, status_solicitacao,
  data_solicitacao, data_cancelamento_contrato, is_churner
FROM view_x
