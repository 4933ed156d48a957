SELECT nome_cluster, cliente_fidelizado, count(*) AS contagem
FROM dashboard_export WHERE nome_cluster IS NOT NULL AND cliente_fidelizado IS NOT NULL
GROUP BY ALL
