"""Business jobs. Each ``*_job``-style function takes ``(spark, tables_dir)``, reads the raw
tables it needs, runs the DataFrame plan and returns the result lazily (or the table it wrote)."""
