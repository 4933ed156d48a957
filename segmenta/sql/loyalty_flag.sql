WITH @common@, @enrich@
SELECT contrato, cliente_fidelizado FROM enr1
