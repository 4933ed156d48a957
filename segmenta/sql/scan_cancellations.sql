SELECT contrato, numero_os, data_solicitacao, data_cancelamento_contrato, login_que_cancelou, pessoa_que_cancelou
FROM cancellations WHERE contrato IS NOT NULL
