"""Column expressions. Each takes column names or SQL strings and runs entirely in the JVM."""
