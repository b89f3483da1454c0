"""Column builders: everything here returns a ``pyspark.sql.Column`` and runs in the JVM."""
