base AS (
  SELECT b.*,
    CASE WHEN regexp_full_match(regexp_replace(idade, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(idade, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_idade,
    CASE WHEN regexp_full_match(regexp_replace(valor_mensalidade, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(valor_mensalidade, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_valor,
    CASE WHEN regexp_full_match(regexp_replace(tempo_base_meses, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(tempo_base_meses, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_tempo,
    CASE WHEN regexp_full_match(regexp_replace(faturas_atraso_12m, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(regexp_replace(faturas_atraso_12m, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS n_faturas
  FROM base_export b
),
missing AS (
  SELECT 'cliente_id' AS coluna, count_if(cliente_id IS NULL) AS nulos, true AS req, 0 AS ord FROM base
  UNION ALL SELECT 'idade', count_if(idade IS NULL), true, 1 FROM base
  UNION ALL SELECT 'valor_mensalidade', count_if(valor_mensalidade IS NULL), true, 2 FROM base
  UNION ALL SELECT 'tempo_base_meses', count_if(tempo_base_meses IS NULL), true, 3 FROM base
  UNION ALL SELECT 'faturas_atraso_12m', count_if(faturas_atraso_12m IS NULL), false, 4 FROM base
),
missing2 AS (
  SELECT coluna, nulos, round_even(100.0 * nulos / (SELECT count(*) FROM base) * 100.0, 0) / 100.0 AS pct_nulos, req FROM missing
),
missing3 AS (
  SELECT coluna, nulos, pct_nulos,
    CASE WHEN NOT req THEN NULL WHEN pct_nulos > 10 THEN 'critical' WHEN nulos > 0 THEN 'warning' END AS severidade
  FROM missing2
),
uniq AS (
  SELECT 'cliente_id' AS coluna,
    count(*) - count(DISTINCT cliente_id) - CASE WHEN count_if(cliente_id IS NULL) > 0 THEN 1 ELSE 0 END AS duplicados
  FROM base
),
numeric AS (
  SELECT 'idade' AS coluna, count_if(idade IS NOT NULL AND n_idade IS NULL) AS nao_numericos, count_if(n_idade < 18) AS abaixo_min, count_if(n_idade > 100) AS acima_max FROM base
  UNION ALL SELECT 'valor_mensalidade', count_if(valor_mensalidade IS NOT NULL AND n_valor IS NULL), count_if(n_valor < 0), count_if(n_valor > 10000) FROM base
  UNION ALL SELECT 'tempo_base_meses', count_if(tempo_base_meses IS NOT NULL AND n_tempo IS NULL), count_if(n_tempo < 0), count_if(n_tempo > 600) FROM base
  UNION ALL SELECT 'faturas_atraso_12m', count_if(faturas_atraso_12m IS NOT NULL AND n_faturas IS NULL), count_if(n_faturas < 0), count_if(n_faturas > 12) FROM base
),
issues AS (
  SELECT coluna, 'nulos' AS verificacao, severidade, nulos AS quantidade FROM missing3 WHERE severidade IS NOT NULL
  UNION ALL SELECT coluna, 'unico', 'critical', duplicados FROM uniq WHERE duplicados > 0
  UNION ALL SELECT coluna, 'nao_numerico', 'warning', nao_numericos FROM numeric WHERE nao_numericos > 0
  UNION ALL SELECT coluna, 'abaixo_min', 'warning', abaixo_min FROM numeric WHERE abaixo_min > 0
  UNION ALL SELECT coluna, 'acima_max', 'warning', acima_max FROM numeric WHERE acima_max > 0
),
grouped AS (
  SELECT count(*) AS n, CASE WHEN cliente_id IS NULL AND idade IS NULL AND valor_mensalidade IS NULL AND tempo_base_meses IS NULL
    AND faturas_atraso_12m IS NULL AND data_extracao IS NULL THEN 1 ELSE 0 END AS vazia
  FROM base_export GROUP BY cliente_id, idade, valor_mensalidade, tempo_base_meses, faturas_atraso_12m, data_extracao, vazia
),
tq AS (
  SELECT sum(n) AS linhas, sum(n - 1) AS duplicadas, sum(n * vazia) AS vazias FROM grouped
),
score AS (
  SELECT CAST(count_if(severidade = 'critical') AS INTEGER) AS criticos, CAST(count_if(severidade = 'warning') AS INTEGER) AS avisos,
    round_even(greatest(0.0, 100.0 - 15.0 * count_if(severidade = 'critical') - 3.0 * count_if(severidade = 'warning')
      - least(10.0, 100.0 * (SELECT duplicadas FROM tq) / (SELECT linhas FROM tq))
      - least(5.0, 100.0 * (SELECT vazias FROM tq) / (SELECT linhas FROM tq))) * 10.0, 0) / 10.0 AS score
  FROM issues
)
