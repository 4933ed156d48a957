WITH @common@, @enrich@
SELECT mediana, q70 AS quantil_70, minimo, maximo FROM stats
