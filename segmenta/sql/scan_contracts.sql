SELECT contrato, last_update, valor_contrato, cidade, status FROM contracts WHERE contrato IS NOT NULL
