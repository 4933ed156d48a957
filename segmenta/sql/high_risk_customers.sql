WITH @common@,
alto AS (SELECT * FROM labelled WHERE risco_churn = 'ALTO')
SELECT contrato, cluster_pred, persona, (SELECT count(*) FROM alto) AS total_alto
FROM alto ORDER BY contrato, cluster_pred LIMIT 10
