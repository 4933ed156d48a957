WITH @common@, @enrich@
SELECT contrato, idade, valor_contrato, (SELECT count(*) FROM enriched) - (SELECT count(*) FROM kept) AS removidos FROM kept
