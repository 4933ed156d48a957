opened AS (SELECT DISTINCT * FROM tickets),
support AS (
  SELECT s.contrato, s.mes_referencia, count(t.contrato) AS chamados
  FROM snap s LEFT JOIN opened t ON t.contrato = s.contrato
    AND t.abertura >= s.mes_referencia - INTERVAL 11 MONTH AND t.abertura < s.mes_referencia + INTERVAL 1 MONTH
  GROUP BY ALL
),
year_back AS (
  SELECT s.contrato, s.mes_referencia,
    min(h.consumo_gb) FILTER (h.mes_referencia BETWEEN s.mes_referencia - INTERVAL 5 MONTH AND s.mes_referencia - INTERVAL 3 MONTH) AS lo1,
    max(h.consumo_gb) FILTER (h.mes_referencia BETWEEN s.mes_referencia - INTERVAL 5 MONTH AND s.mes_referencia - INTERVAL 3 MONTH) AS hi1,
    min(h.consumo_gb) FILTER (h.mes_referencia > s.mes_referencia - INTERVAL 3 MONTH) AS lo2,
    max(h.consumo_gb) FILTER (h.mes_referencia > s.mes_referencia - INTERVAL 3 MONTH) AS hi2,
    count(*) FILTER (h.faturas_atraso > 0) AS atrasos,
    arg_min(h.valor_contrato, h.mes_referencia) FILTER (h.valor_contrato IS NOT NULL) AS primeiro
  FROM snap s JOIN snap h ON h.contrato = s.contrato AND h.mes_referencia BETWEEN s.mes_referencia - INTERVAL 11 MONTH AND s.mes_referencia
  GROUP BY ALL
),
aged AS (
  SELECT *, (year(mes_referencia) - year(data_criacao_contrato)) * 12 + month(mes_referencia) - month(data_criacao_contrato) AS idade_meses FROM snap
),
behaviour AS (
  SELECT contrato, mes_referencia,
    CASE WHEN lo1 IS NULL OR lo2 IS NULL THEN 'desconhecido' WHEN greatest(hi1, hi2) <= 2 * least(lo1, lo2) THEN 'estável'
      WHEN lo2 > hi1 THEN 'crescente' WHEN hi2 < lo1 THEN 'decrescente' ELSE 'irregular' END AS tendencia_uso,
    CASE WHEN atrasos = 0 THEN 'pontual' WHEN atrasos <= 3 THEN 'atraso_ocasional' WHEN atrasos <= 6 THEN 'atraso_frequente' ELSE 'inadimplente' END AS perfil_pagamento,
    CASE WHEN valor_contrato IS NULL OR valor_contrato < 0 THEN 'desconhecido' WHEN valor_contrato > primeiro THEN 'crescimento'
      WHEN valor_contrato = primeiro THEN 'estabilidade' ELSE 'declínio' END AS tendencia_financeira,
    CASE WHEN chamados = 0 THEN 'sem_contato' WHEN chamados <= 2 THEN 'eventual' WHEN chamados <= 5 THEN 'frequente' ELSE 'intensivo' END AS padrao_atendimento,
    CASE WHEN valor_contrato IS NULL OR valor_contrato < 0 THEN 'desconhecido' WHEN valor_contrato < 100 THEN 'baixo_valor'
      WHEN valor_contrato < 300 THEN 'medio_valor' WHEN valor_contrato < 1000 THEN 'alto_valor' ELSE 'premium' END AS valor_relativo,
    CASE WHEN idade_meses IS NULL OR idade_meses < 0 THEN 'desconhecido' WHEN idade_meses <= 6 THEN 'novo' WHEN idade_meses <= 24 THEN 'estabelecido'
      WHEN idade_meses <= 60 THEN 'veterano' ELSE 'longo_prazo' END AS tempo_vida
  FROM aged JOIN year_back USING (contrato, mes_referencia) JOIN support USING (contrato, mes_referencia)
)
