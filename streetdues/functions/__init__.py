"""Column expressions that use only Spark built-ins and run inside the JVM."""
