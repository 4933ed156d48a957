WITH @quality@
SELECT coluna, nulos, pct_nulos, severidade FROM missing3
