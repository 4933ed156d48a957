WITH @common@
SELECT contrato, protocolo_atendimento, abertura, negativo, resolvido, dias_resolucao FROM tickets_cls
