WITH @common@
SELECT contrato, valor_contrato, aging_meses, velocidade_num, regiao, faixa_valor, faixa_aging, faixa_velocidade,
  faixa_vencimento, cliente_tipo
FROM bands_x2
