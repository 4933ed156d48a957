WITH @common@, @enrich@
SELECT contrato, tipo_meio_cobranca FROM enriched
