WITH @common@, @enrich@
SELECT contrato, idade FROM enr0
