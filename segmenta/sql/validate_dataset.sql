WITH @quality@
SELECT coluna, verificacao, severidade, CAST(quantidade AS BIGINT) AS quantidade, (SELECT score FROM score) AS score,
  (SELECT CASE WHEN score >= 90 THEN 'Excelente' WHEN score >= 75 THEN 'Boa' WHEN score >= 50 THEN 'Regular' ELSE 'Problemática' END FROM score) AS nivel
FROM issues
