WITH @segments@
SELECT contrato, mes_referencia, faixa_valor, faixa_aging, regiao, faixa_velocidade, perfil_atendimento, is_churner, cliente_tipo,
  faixa_vencimento, tipo_produto, canal_produto, cluster, distancia, persona, risco_churn, cancelado
FROM segments
