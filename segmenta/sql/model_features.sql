WITH @common@
SELECT contrato, faixa_valor, faixa_aging, regiao, faixa_velocidade, perfil_atendimento, is_churner, cliente_tipo,
  faixa_vencimento, tipo_produto, canal_produto, aging_meses, velocidade_num
FROM features_m
