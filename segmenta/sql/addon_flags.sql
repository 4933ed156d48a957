WITH @common@, @enrich@
SELECT contrato, mesh_ponto_1, mesh_ponto_2, mesh_ponto_3, clube, hbo_max, paramount_plus, seguro_residencial FROM enr1
