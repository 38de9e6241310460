"""Column expressions. Each takes columns or their names and runs inside the JVM."""
