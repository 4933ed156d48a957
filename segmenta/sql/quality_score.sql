WITH @quality@
SELECT criticos, avisos, score,
  CASE WHEN score >= 90 THEN 'Excelente' WHEN score >= 75 THEN 'Boa' WHEN score >= 50 THEN 'Regular' ELSE 'Problemática' END AS nivel,
  score >= 75 AS aprovado
FROM score
