WITH @common@
SELECT * FROM rollup_m
