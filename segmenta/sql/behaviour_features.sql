WITH @segments@, @behaviour@
SELECT * FROM behaviour
