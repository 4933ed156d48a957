SELECT contrato, protocolo_atendimento, tipo, status, abertura, fechamento, last_update
FROM tickets WHERE contrato IS NOT NULL AND last_update >= TIMESTAMP '2024-01-01 00:00:00'
