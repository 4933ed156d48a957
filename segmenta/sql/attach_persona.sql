WITH @common@
SELECT contrato, cluster_pred AS cluster, persona, risco_churn, acao_recomendada FROM labelled
