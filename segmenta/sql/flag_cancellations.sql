SELECT contrato, numero_os,
  coalesce(try_strptime(data_solicitacao, '%Y-%m-%d %H:%M:%S'), try_strptime(data_solicitacao, '%Y-%m-%d')) AS data_solicitacao,
  coalesce(try_strptime(data_cancelamento_contrato, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cancelamento_contrato, '%Y-%m-%d')) AS data_cancelamento_contrato,
  coalesce(try_strptime(data_execucao, '%Y-%m-%d %H:%M:%S'), try_strptime(data_execucao, '%Y-%m-%d')) AS data_execucao,
  coalesce(try_strptime(data_critica, '%Y-%m-%d %H:%M:%S'), try_strptime(data_critica, '%Y-%m-%d')) AS data_critica,
  coalesce(try_strptime(data_remocao, '%Y-%m-%d %H:%M:%S'), try_strptime(data_remocao, '%Y-%m-%d')) AS data_remocao,
  coalesce(try_strptime(data_cancelamento_contrato, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cancelamento_contrato, '%Y-%m-%d')) IS NOT NULL AS tem_cancelamento,
  coalesce(try_strptime(data_solicitacao, '%Y-%m-%d %H:%M:%S'), try_strptime(data_solicitacao, '%Y-%m-%d')) IS NOT NULL AS tem_solicitacao,
  CAST(CASE WHEN data_cancelamento_contrato IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS contrato_cancelado
FROM cancellations
