WITH @common@,
long AS (
  SELECT DISTINCT coluna, valor FROM (
    UNPIVOT (SELECT faixa_valor, faixa_aging, regiao, faixa_velocidade, perfil_atendimento, is_churner, cliente_tipo,
                    faixa_vencimento, tipo_produto, canal_produto FROM features_m)
    ON COLUMNS(*) INTO NAME coluna VALUE valor)
),
dict AS (SELECT coluna, valor, CAST(row_number() OVER (PARTITION BY coluna ORDER BY valor) - 1 AS INTEGER) AS codigo FROM long)
SELECT f.contrato,
  (SELECT codigo FROM dict WHERE coluna = 'faixa_valor' AND valor = f.faixa_valor) AS faixa_valor,
  (SELECT codigo FROM dict WHERE coluna = 'faixa_aging' AND valor = f.faixa_aging) AS faixa_aging,
  (SELECT codigo FROM dict WHERE coluna = 'regiao' AND valor = f.regiao) AS regiao,
  (SELECT codigo FROM dict WHERE coluna = 'faixa_velocidade' AND valor = f.faixa_velocidade) AS faixa_velocidade,
  (SELECT codigo FROM dict WHERE coluna = 'perfil_atendimento' AND valor = f.perfil_atendimento) AS perfil_atendimento,
  (SELECT codigo FROM dict WHERE coluna = 'is_churner' AND valor = f.is_churner) AS is_churner,
  (SELECT codigo FROM dict WHERE coluna = 'cliente_tipo' AND valor = f.cliente_tipo) AS cliente_tipo,
  (SELECT codigo FROM dict WHERE coluna = 'faixa_vencimento' AND valor = f.faixa_vencimento) AS faixa_vencimento,
  (SELECT codigo FROM dict WHERE coluna = 'tipo_produto' AND valor = f.tipo_produto) AS tipo_produto,
  (SELECT codigo FROM dict WHERE coluna = 'canal_produto' AND valor = f.canal_produto) AS canal_produto
FROM features_m f
