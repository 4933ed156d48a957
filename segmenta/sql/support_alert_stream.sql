WITH complaints AS (
  SELECT contrato, abertura FROM (SELECT DISTINCT * FROM tickets)
  WHERE contrato IS NOT NULL AND abertura IS NOT NULL
    AND regexp_matches(lower(tipo), 'reclamacao|reclamação|problema|erro|falha|defeito|ruim|insatisfacao')
)
SELECT contrato, list_sort(list(abertura))[3] AS alerta_em, count(*) AS reclamacoes
FROM complaints GROUP BY contrato HAVING count(*) > 2
