"""Jobs bound to the input tables: each takes ``(spark, base)`` where ``base`` is the folder holding
the tables, and returns the job's result DataFrame."""
