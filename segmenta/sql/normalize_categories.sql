WITH standard AS (
  SELECT row_number() OVER () AS id, contrato,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(tipo_contrato)), '\s+', ' ', 'g')), ''), 'MISSING') AS tipo_contrato,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(tipo_cliente)), '\s+', ' ', 'g')), ''), 'MISSING') AS tipo_cliente,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(ramo_atividade)), '\s+', ' ', 'g')), ''), 'MISSING') AS ramo_atividade,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(cidade)), '\s+', ' ', 'g')), ''), 'MISSING') AS cidade,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(tipo_produto)), '\s+', ' ', 'g')), ''), 'MISSING') AS tipo_produto,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(canal_produto)), '\s+', ' ', 'g')), ''), 'MISSING') AS canal_produto,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(motivo_cancelamento)), '\s+', ' ', 'g')), ''), 'MISSING') AS motivo_cancelamento,
    coalesce(nullif(trim(regexp_replace(upper(strip_accents(tipo_churn)), '\s+', ' ', 'g')), ''), 'MISSING') AS tipo_churn
  FROM contracts
),
long AS (UNPIVOT standard ON tipo_contrato, tipo_cliente, ramo_atividade, cidade, tipo_produto, canal_produto, motivo_cancelamento, tipo_churn INTO NAME coluna VALUE categoria),
counts AS (SELECT coluna, categoria, count(*) AS linhas FROM long WHERE categoria <> 'MISSING' GROUP BY ALL),
kept AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY coluna ORDER BY linhas DESC, categoria) <= 20),
final AS (
  SELECT id, contrato, coluna, CASE WHEN categoria = 'MISSING' OR linhas >= 50 THEN categoria ELSE 'OUTROS' END AS categoria
  FROM long LEFT JOIN kept USING (coluna, categoria)
)
SELECT any_value(contrato) AS contrato,
  any_value(categoria) FILTER (coluna = 'tipo_contrato') AS tipo_contrato,
  any_value(categoria) FILTER (coluna = 'tipo_cliente') AS tipo_cliente,
  any_value(categoria) FILTER (coluna = 'ramo_atividade') AS ramo_atividade,
  any_value(categoria) FILTER (coluna = 'cidade') AS cidade,
  any_value(categoria) FILTER (coluna = 'tipo_produto') AS tipo_produto,
  any_value(categoria) FILTER (coluna = 'canal_produto') AS canal_produto,
  any_value(categoria) FILTER (coluna = 'motivo_cancelamento') AS motivo_cancelamento,
  any_value(categoria) FILTER (coluna = 'tipo_churn') AS tipo_churn
FROM final GROUP BY id
