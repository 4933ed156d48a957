WITH @quality@,
long AS (
  SELECT 'idade' AS coluna, n_idade AS x FROM base UNION ALL SELECT 'valor_mensalidade', n_valor FROM base
  UNION ALL SELECT 'tempo_base_meses', n_tempo FROM base UNION ALL SELECT 'faturas_atraso_12m', n_faturas FROM base
)
SELECT coluna, round_even(avg(x) * 100.0, 0) / 100.0 AS media, round_even(quantile_cont(x, 0.5) * 100.0, 0) / 100.0 AS mediana,
  round_even(stddev_samp(x) * 100.0, 0) / 100.0 AS desvio, round_even(min(x) * 100.0, 0) / 100.0 AS minimo,
  round_even(max(x) * 100.0, 0) / 100.0 AS maximo
FROM long WHERE x IS NOT NULL GROUP BY coluna
