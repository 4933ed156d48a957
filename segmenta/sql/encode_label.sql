WITH @common@,
long AS (
  SELECT DISTINCT coluna, valor FROM (
    UNPIVOT (SELECT faixa_valor, faixa_aging, regiao, faixa_velocidade, perfil_atendimento, is_churner, cliente_tipo,
                    faixa_vencimento, tipo_produto, canal_produto FROM features_m)
    ON COLUMNS(*) INTO NAME coluna VALUE valor)
)
SELECT coluna, valor, CAST(row_number() OVER (PARTITION BY coluna ORDER BY valor) - 1 AS INTEGER) AS codigo FROM long
