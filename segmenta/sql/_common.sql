contracts_k AS (
  SELECT * FROM contracts WHERE contrato IS NOT NULL
),
bands_x AS (
  SELECT c.*,
    coalesce(round_even(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(c.data_criacao_contrato)) / 86400000000.0) / 30.44 * 10.0, 0) / 10.0, 0.0) AS aging_meses,
    coalesce(TRY_CAST(regexp_extract(c.velocidade, '([0-9]+)', 1) AS DOUBLE), 0.0) AS velocidade_num,
    CASE WHEN regexp_replace(c.cidade, '^\s+|\s+$', '', 'g') IN ('CURITIBA', 'Curitiba', 'curitiba') THEN 'curitiba' ELSE 'interior' END AS regiao,
    coalesce(c.tipo_cliente, 'indefinido') AS cliente_tipo
  FROM contracts_k c
),
bands_x2 AS (
  SELECT b.*,
    CASE WHEN valor_contrato > 0 AND valor_contrato <= 105 THEN 'muito_baixo' WHEN valor_contrato > 105 AND valor_contrato <= 120 THEN 'baixo'
         WHEN valor_contrato > 120 AND valor_contrato <= 135 THEN 'medio' WHEN valor_contrato > 135 AND valor_contrato <= 155 THEN 'alto'
         WHEN valor_contrato > 155 THEN 'muito_alto' ELSE 'nan' END AS faixa_valor,
    CASE WHEN aging_meses > 0 AND aging_meses <= 10 THEN 'muito_novo' WHEN aging_meses > 10 AND aging_meses <= 21 THEN 'novo'
         WHEN aging_meses > 21 AND aging_meses <= 38 THEN 'medio' WHEN aging_meses > 38 AND aging_meses <= 73 THEN 'antigo'
         WHEN aging_meses > 73 THEN 'muito_antigo' ELSE 'nan' END AS faixa_aging,
    CASE WHEN velocidade_num > 0 AND velocidade_num <= 100 THEN 'baixa' WHEN velocidade_num > 100 AND velocidade_num <= 300 THEN 'media'
         WHEN velocidade_num > 300 AND velocidade_num <= 500 THEN 'alta' WHEN velocidade_num > 500 AND velocidade_num <= 700 THEN 'muito_alta'
         WHEN velocidade_num > 700 THEN 'ultra' ELSE 'nan' END AS faixa_velocidade,
    CASE WHEN coalesce(dia_vencimento, 15) > 0 AND coalesce(dia_vencimento, 15) <= 10 THEN 'inicio_mes'
         WHEN coalesce(dia_vencimento, 15) > 10 AND coalesce(dia_vencimento, 15) <= 20 THEN 'meio_mes'
         WHEN coalesce(dia_vencimento, 15) > 20 AND coalesce(dia_vencimento, 15) <= 31 THEN 'fim_mes' ELSE 'nan' END AS faixa_vencimento
  FROM bands_x b
),
tickets_cls AS (
  SELECT t.*,
    coalesce(contains(lower(tipo), 'reclamacao') OR contains(lower(tipo), 'reclamação') OR contains(lower(tipo), 'problema')
      OR contains(lower(tipo), 'erro') OR contains(lower(tipo), 'falha') OR contains(lower(tipo), 'defeito')
      OR contains(lower(tipo), 'ruim') OR contains(lower(tipo), 'insatisfacao'), false) AS negativo,
    coalesce(upper(status) IN ('FECHADO', 'RESOLVIDO', 'CONCLUIDO'), false) AS resolvido,
    CAST(floor((epoch_us(fechamento) - epoch_us(abertura)) / 86400000000.0) AS BIGINT) AS dias_resolucao
  FROM tickets t
),
rollup_x AS (
  SELECT contrato,
    count(protocolo_atendimento) AS total_atendimentos,
    count_if(negativo) AS atendimentos_negativos,
    count_if(resolvido) AS atendimentos_resolvidos,
    round_even(avg(dias_resolucao) * 100.0, 0) / 100.0 AS tempo_medio_resolucao,
    count(abertura) AS total_protocolos,
    CASE WHEN count(protocolo_atendimento) = 0 THEN 0.0 ELSE round_even(CAST(count_if(resolvido) AS DOUBLE) / count(protocolo_atendimento) * 100.0, 0) / 100.0 END AS taxa_resolucao,
    CASE WHEN count(protocolo_atendimento) = 0 THEN 0.0 ELSE round_even(CAST(count_if(negativo) AS DOUBLE) / count(protocolo_atendimento) * 100.0, 0) / 100.0 END AS taxa_atendimentos_negativos,
    CASE WHEN count(protocolo_atendimento) = 0 THEN 'sem_atendimento' WHEN count_if(negativo) > 2 THEN 'problematico' ELSE 'com_atendimento' END AS perfil_atendimento
  FROM tickets_cls
  WHERE contrato IS NOT NULL AND last_update >= TIMESTAMP '2024-01-01 00:00:00'
  GROUP BY contrato
),
canc_flag AS (
  SELECT c.*,
    coalesce(try_strptime(data_solicitacao, '%Y-%m-%d %H:%M:%S'), try_strptime(data_solicitacao, '%Y-%m-%d')) AS sol_ts,
    coalesce(try_strptime(data_cancelamento_contrato, '%Y-%m-%d %H:%M:%S'), try_strptime(data_cancelamento_contrato, '%Y-%m-%d')) AS canc_ts
  FROM cancellations c
  WHERE contrato IS NOT NULL
),
canc_rollup AS (
  SELECT contrato,
    bool_or(canc_ts IS NOT NULL) AS tem_cancelamento,
    bool_or(sol_ts IS NOT NULL) AS tem_solicitacao,
    first(motivo_cancelamento ORDER BY sol_ts ASC NULLS LAST, numero_os ASC NULLS LAST, motivo_cancelamento) FILTER (WHERE motivo_cancelamento IS NOT NULL) AS motivo_cancelamento_cancelados,
    first(canal_solicitacao ORDER BY sol_ts ASC NULLS LAST, numero_os ASC NULLS LAST, canal_solicitacao) FILTER (WHERE canal_solicitacao IS NOT NULL) AS canal_solicitacao,
    first(status_solicitacao ORDER BY sol_ts ASC NULLS LAST, numero_os ASC NULLS LAST, status_solicitacao) FILTER (WHERE status_solicitacao IS NOT NULL) AS status_solicitacao,
    min(sol_ts) AS data_solicitacao,
    min(canc_ts) AS data_cancelamento_contrato,
    CASE WHEN bool_or(canc_ts IS NOT NULL) THEN 'cancelado' WHEN bool_or(sol_ts IS NOT NULL) THEN 'solicitou_cancel' ELSE 'ativo' END AS is_churner
  FROM canc_flag
  GROUP BY contrato
),
view_x AS (
  SELECT b.contrato, b.motivo_cancelamento, b.valor_contrato, b.aging_meses, b.velocidade_num, b.regiao,
    b.faixa_valor, b.faixa_aging, b.faixa_velocidade, b.faixa_vencimento, b.cliente_tipo,
    coalesce(t.total_atendimentos, 0) AS total_atendimentos,
    coalesce(t.atendimentos_negativos, 0) AS atendimentos_negativos,
    coalesce(t.atendimentos_resolvidos, 0) AS atendimentos_resolvidos,
    coalesce(t.tempo_medio_resolucao, 0.0) AS tempo_medio_resolucao,
    t.total_protocolos,
    coalesce(t.taxa_resolucao, 0.0) AS taxa_resolucao,
    coalesce(t.taxa_atendimentos_negativos, 0.0) AS taxa_atendimentos_negativos,
    coalesce(t.perfil_atendimento, 'sem_atendimento') AS perfil_atendimento,
    coalesce(k.tem_cancelamento, false) AS tem_cancelamento,
    coalesce(k.tem_solicitacao, false) AS tem_solicitacao,
    k.motivo_cancelamento_cancelados, k.canal_solicitacao, k.status_solicitacao,
    k.data_solicitacao, k.data_cancelamento_contrato,
    coalesce(k.is_churner, 'ativo') AS is_churner,
    b.data_nascimento, b.produto_final, b.data_criacao_contrato
  FROM bands_x2 b
  LEFT JOIN rollup_x t ON t.contrato = b.contrato
  LEFT JOIN canc_rollup k ON k.contrato = b.contrato
),
rollup_m AS (
  SELECT contrato,
    count(*) AS total_atendimentos,
    count_if(coalesce(contains(tipo, 'reclamacao') OR contains(tipo, 'problema'), false)) AS atendimentos_negativos,
    count_if(coalesce(status = 'Fechado', false)) AS atendimentos_resolvidos,
    CAST(max(CASE WHEN abertura IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS teve_atendimento
  FROM tickets WHERE contrato IS NOT NULL GROUP BY contrato
),
canc_raw AS (
  SELECT contrato, motivo_cancelamento AS motivo_cancel_detalhado, canal_solicitacao, status_solicitacao,
    CAST(CASE WHEN data_cancelamento_contrato IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS contrato_cancelado
  FROM cancellations WHERE contrato IS NOT NULL
),
training AS (
  SELECT c.contrato, c.valor_contrato, c.cidade, c.velocidade, c.tipo_cliente, c.dia_vencimento,
    c.data_criacao_contrato, c.data_pedido_cancelamento, c.tipo_produto, c.canal_produto, c.cpf_cnpj,
    coalesce(t.total_atendimentos, 0) AS total_atendimentos,
    coalesce(t.atendimentos_negativos, 0) AS atendimentos_negativos,
    coalesce(t.atendimentos_resolvidos, 0) AS atendimentos_resolvidos,
    coalesce(t.teve_atendimento, 0) AS teve_atendimento,
    r.motivo_cancel_detalhado, r.canal_solicitacao, r.status_solicitacao,
    coalesce(r.contrato_cancelado, 0) AS contrato_cancelado
  FROM contracts_k c
  LEFT JOIN rollup_m t ON t.contrato = c.contrato
  LEFT JOIN canc_raw r ON r.contrato = c.contrato
),
features_m0 AS (
  SELECT t.*,
    floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(data_criacao_contrato)) / 86400000000.0) / 30.0 AS aging_meses,
    TRY_CAST(nullif(regexp_extract(velocidade, '([0-9]+)', 1), '') AS DOUBLE) AS velocidade_num
  FROM training t
),
features_m AS (
  SELECT contrato, valor_contrato, total_atendimentos, atendimentos_negativos, atendimentos_resolvidos, aging_meses, velocidade_num,
    CASE WHEN valor_contrato > 0 AND valor_contrato <= 105 THEN 'muito_baixo' WHEN valor_contrato > 105 AND valor_contrato <= 120 THEN 'baixo'
         WHEN valor_contrato > 120 AND valor_contrato <= 135 THEN 'medio' WHEN valor_contrato > 135 AND valor_contrato <= 155 THEN 'alto'
         WHEN valor_contrato > 155 THEN 'muito_alto' ELSE 'desconhecido' END AS faixa_valor,
    CASE WHEN coalesce(aging_meses, 0) > 0 AND coalesce(aging_meses, 0) <= 10 THEN 'muito_novo' WHEN coalesce(aging_meses, 0) > 10 AND coalesce(aging_meses, 0) <= 21 THEN 'novo'
         WHEN coalesce(aging_meses, 0) > 21 AND coalesce(aging_meses, 0) <= 38 THEN 'medio' WHEN coalesce(aging_meses, 0) > 38 AND coalesce(aging_meses, 0) <= 73 THEN 'antigo'
         WHEN coalesce(aging_meses, 0) > 73 THEN 'muito_antigo' ELSE 'desconhecido' END AS faixa_aging,
    CASE WHEN cidade IN ('CURITIBA', 'Curitiba', 'curitiba') THEN 'curitiba' ELSE 'interior' END AS regiao,
    CASE WHEN coalesce(velocidade_num, 0) > 0 AND coalesce(velocidade_num, 0) <= 100 THEN 'baixa' WHEN coalesce(velocidade_num, 0) > 100 AND coalesce(velocidade_num, 0) <= 300 THEN 'media'
         WHEN coalesce(velocidade_num, 0) > 300 AND coalesce(velocidade_num, 0) <= 500 THEN 'alta' WHEN coalesce(velocidade_num, 0) > 500 AND coalesce(velocidade_num, 0) <= 700 THEN 'muito_alta'
         WHEN coalesce(velocidade_num, 0) > 700 THEN 'ultra' ELSE 'desconhecido' END AS faixa_velocidade,
    CASE WHEN atendimentos_negativos > 2 THEN 'problematico' WHEN total_atendimentos = 0 THEN 'sem_atendimento' ELSE 'com_atendimento' END AS perfil_atendimento,
    CASE WHEN data_pedido_cancelamento IS NOT NULL THEN 'solicitou_cancel' WHEN contrato_cancelado = 1 THEN 'cancelado' ELSE 'ativo' END AS is_churner,
    coalesce(tipo_cliente, 'indefinido') AS cliente_tipo,
    CASE WHEN coalesce(dia_vencimento, 15) > 0 AND coalesce(dia_vencimento, 15) <= 10 THEN 'inicio_mes'
         WHEN coalesce(dia_vencimento, 15) > 10 AND coalesce(dia_vencimento, 15) <= 20 THEN 'meio_mes'
         WHEN coalesce(dia_vencimento, 15) > 20 AND coalesce(dia_vencimento, 15) <= 31 THEN 'fim_mes' ELSE 'desconhecido' END AS faixa_vencimento,
    coalesce(tipo_produto, 'desconhecido') AS tipo_produto,
    coalesce(canal_produto, 'desconhecido') AS canal_produto
  FROM features_m0
),
rows_m AS (
  SELECT row_number() OVER () AS rid, f.* FROM features_m f
),
cents AS (
  SELECT * FROM segment_centroids WHERE model_version = (SELECT max(model_version) FROM segment_centroids)
),
dists AS (
  SELECT r.rid, c.cluster,
    CAST((r.faixa_valor IS DISTINCT FROM c.faixa_valor) AS INTEGER) + CAST((r.faixa_aging IS DISTINCT FROM c.faixa_aging) AS INTEGER)
    + CAST((r.regiao IS DISTINCT FROM c.regiao) AS INTEGER) + CAST((r.faixa_velocidade IS DISTINCT FROM c.faixa_velocidade) AS INTEGER)
    + CAST((r.perfil_atendimento IS DISTINCT FROM c.perfil_atendimento) AS INTEGER) + CAST((r.is_churner IS DISTINCT FROM c.is_churner) AS INTEGER)
    + CAST((r.cliente_tipo IS DISTINCT FROM c.cliente_tipo) AS INTEGER) + CAST((r.faixa_vencimento IS DISTINCT FROM c.faixa_vencimento) AS INTEGER)
    + CAST((r.tipo_produto IS DISTINCT FROM c.tipo_produto) AS INTEGER) + CAST((r.canal_produto IS DISTINCT FROM c.canal_produto) AS INTEGER) AS d
  FROM rows_m r, cents c
),
best AS (
  SELECT rid, CAST(arg_min(cluster, d * 100000 + cluster) AS INTEGER) AS cluster, CAST(min(d) AS INTEGER) AS distancia
  FROM dists GROUP BY rid
),
personas_k AS (
  SELECT cluster, min(persona) AS persona, min(risco_churn) AS risco_churn, min(acao_recomendada) AS acao_recomendada
  FROM personas GROUP BY cluster
),
labelled AS (
  SELECT r.*, b.cluster AS cluster_pred, b.distancia,
    coalesce(p.persona, 'Cluster ' || CAST(b.cluster AS VARCHAR)) AS persona,
    coalesce(p.risco_churn, 'N/A') AS risco_churn,
    coalesce(p.acao_recomendada, 'N/A') AS acao_recomendada
  FROM rows_m r JOIN best b ON b.rid = r.rid
  LEFT JOIN personas_k p ON p.cluster = b.cluster
)
