"""Named jobs. Each public job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` and returns its result lazily."""
