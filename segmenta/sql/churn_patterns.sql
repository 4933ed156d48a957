WITH @segments@, @behaviour@, @outcomes@,
-- Every combination of the six behaviours, named or left open, with its exit rate.
patterns AS (
  SELECT cluster, coalesce(tendencia_uso, 'todos') AS a, coalesce(perfil_pagamento, 'todos') AS b, coalesce(tendencia_financeira, 'todos') AS c,
    coalesce(padrao_atendimento, 'todos') AS d, coalesce(valor_relativo, 'todos') AS e, coalesce(tempo_vida, 'todos') AS f,
    6 - bit_count(grouping(tendencia_uso, perfil_pagamento, tendencia_financeira, padrao_atendimento, valor_relativo, tempo_vida)::bigint) AS named,
    count(*) AS linhas, count(*) FILTER (sai) AS saidas, count(*) FILTER (sai) / count(*) AS taxa
  FROM outcomes JOIN behaviour USING (contrato, mes_referencia)
  WHERE NOT cancelado
  GROUP BY cluster, CUBE (tendencia_uso, perfil_pagamento, tendencia_financeira, padrao_atendimento, valor_relativo, tempo_vida)
)
SELECT p.cluster, p.a AS tendencia_uso, p.b AS perfil_pagamento, p.c AS tendencia_financeira, p.d AS padrao_atendimento,
  p.e AS valor_relativo, p.f AS tempo_vida, p.linhas, p.saidas, p.taxa, p.taxa / all_rows.taxa AS lift
FROM patterns p JOIN patterns all_rows ON all_rows.cluster = p.cluster AND all_rows.named = 0
WHERE p.named BETWEEN 1 AND 3 AND p.linhas >= 100 AND NOT EXISTS (
  SELECT 1 FROM patterns w
  WHERE w.cluster = p.cluster AND w.named < p.named AND w.taxa >= p.taxa
    AND w.a IN (p.a, 'todos') AND w.b IN (p.b, 'todos') AND w.c IN (p.c, 'todos')
    AND w.d IN (p.d, 'todos') AND w.e IN (p.e, 'todos') AND w.f IN (p.f, 'todos'))
