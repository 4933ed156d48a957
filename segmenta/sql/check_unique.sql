WITH @quality@
SELECT coluna, duplicados, CASE WHEN duplicados > 0 THEN 'critical' END AS severidade FROM uniq
