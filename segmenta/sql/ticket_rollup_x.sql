WITH @common@
SELECT * FROM rollup_x
