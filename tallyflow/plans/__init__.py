"""Query plans: each public function takes ``(spark, data_dir)``, reads the stored
tables under ``data_dir`` and returns the result DataFrame without collecting it.
Reference SQL for DuckDB sits beside a query as a ``*_SQL`` constant where the result
can be stated exactly; the tests compare both."""
