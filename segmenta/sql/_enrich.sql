stats AS (
  SELECT quantile_cont(valor_contrato, 0.5) AS mediana, quantile_cont(valor_contrato, 0.7) AS q70,
    min(valor_contrato) AS minimo, max(valor_contrato) AS maximo
  FROM view_x
),
enr0 AS (
  SELECT v.*,
    CAST(coalesce(round_even(floor((epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(data_nascimento)) / 86400000000.0) / 365.25, 0), 35) AS INTEGER) AS idade,
    lower(produto_final) AS p
  FROM view_x v
),
enr1 AS (
  SELECT e.*,
    CASE WHEN coalesce(contains(p, 'mesh') OR contains(p, 'wifi') OR contains(p, 'wi-fi') OR contains(p, 'wireless'), false) THEN 'Sim' ELSE 'Não' END AS mesh_ponto_1,
    'Não' AS mesh_ponto_2,
    'Não' AS mesh_ponto_3,
    CASE WHEN coalesce(valor_contrato > 120, false) THEN 'Sim' ELSE 'Não' END AS clube,
    CASE WHEN coalesce(valor_contrato > 140, false) OR coalesce(contains(p, 'hbo') OR contains(p, 'premium') OR contains(p, 'max'), false) THEN 'Sim' ELSE 'Não' END AS hbo_max,
    CASE WHEN coalesce(valor_contrato > 110, false) OR coalesce(contains(p, 'paramount') OR contains(p, 'plus') OR contains(p, 'streaming'), false) THEN 'Sim' ELSE 'Não' END AS paramount_plus,
    CASE WHEN coalesce(valor_contrato > 130 AND aging_meses > 24, false) THEN 'Sim' ELSE 'Não' END AS seguro_residencial,
    CASE WHEN coalesce(aging_meses > 24, false) AND coalesce(is_churner = 'ativo', false)
          AND coalesce(atendimentos_negativos <= 1, false) AND coalesce(valor_contrato >= (SELECT mediana FROM stats), false)
         THEN 'Sim' ELSE 'Não' END AS cliente_fidelizado
  FROM enr0 e
),
enriched AS (
  SELECT e.*,
    CASE WHEN coalesce(valor_contrato > (SELECT q70 FROM stats), false) OR cliente_fidelizado = 'Sim'
          OR coalesce(atendimentos_negativos = 0 AND valor_contrato > (SELECT mediana FROM stats), false)
         THEN 'Débito Automático' ELSE 'Boleto' END AS tipo_meio_cobranca,
    CAST(round_even(least(greatest(
      650.0
      + coalesce((valor_contrato - (SELECT minimo FROM stats)) / nullif((SELECT maximo FROM stats) - (SELECT minimo FROM stats), 0) * 200.0, 0.0)
      + coalesce(least(aging_meses * 2.0, 100.0), 0.0)
      + coalesce(CAST(atendimentos_negativos AS DOUBLE) * -50.0, 0.0)
      + CASE WHEN is_churner = 'solicitou_cancel' THEN -100.0 WHEN is_churner = 'cancelado' THEN -200.0 ELSE 0.0 END
      + CASE WHEN cliente_fidelizado = 'Sim' THEN 50.0 ELSE 0.0 END, 300.0), 950.0), 0) AS INTEGER) AS score_credito,
    CASE WHEN valor_contrato IS NULL THEN NULL ELSE
      round_even(CASE WHEN regiao = 'curitiba' THEN 3.2 WHEN regiao = 'interior' THEN 2.1 ELSE 2.5 END
        * least(greatest(1.0 + (valor_contrato - 100.0) / 1000.0, 0.5), 5.0) * 10.0, 0) / 10.0 END AS renda_media
  FROM enr1 e
),
kept AS (
  SELECT * FROM enriched
  WHERE coalesce(idade BETWEEN 15 AND 100, false) AND coalesce(valor_contrato > 0, false) AND contrato IS NOT NULL
)
