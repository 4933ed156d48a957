WITH @quality@
SELECT coluna, nao_numericos, abaixo_min, acima_max,
  CAST((nao_numericos > 0)::INTEGER + (abaixo_min > 0)::INTEGER + (acima_max > 0)::INTEGER AS INTEGER) AS avisos
FROM numeric
