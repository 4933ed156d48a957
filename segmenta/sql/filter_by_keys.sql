SELECT contrato, cpf_cnpj FROM contracts WHERE contrato IS NOT NULL
