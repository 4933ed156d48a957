WITH @common@, @enrich@
SELECT contrato, score_credito FROM enriched
