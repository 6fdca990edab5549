"""Column expressions that run in the JVM. They take column names or SQL expressions and return columns."""
