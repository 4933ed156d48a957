WITH @common@, @enrich@
SELECT contrato, idade, regiao, tipo_meio_cobranca, mesh_ponto_1, mesh_ponto_2, mesh_ponto_3, clube, hbo_max,
  paramount_plus, seguro_residencial, cliente_fidelizado, coalesce(velocidade_num, 0.0) AS velocidade_num,
  coalesce(score_credito, 0) AS score_credito, coalesce(renda_media, 0.0) AS renda_media,
  coalesce(total_atendimentos, 0) AS total_atendimentos, coalesce(atendimentos_negativos, 0) AS atendimentos_negativos,
  coalesce(valor_contrato, 0.0) AS valor_contrato
FROM kept
