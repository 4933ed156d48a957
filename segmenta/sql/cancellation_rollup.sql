WITH @common@
SELECT * FROM canc_rollup
