WITH @common@, @enrich@
SELECT contrato, renda_media FROM enriched
