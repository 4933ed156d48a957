WITH @common@
SELECT r.contrato, b.cluster, b.distancia FROM rows_m r JOIN best b ON b.rid = r.rid
