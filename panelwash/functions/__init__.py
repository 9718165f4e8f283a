"""Column expressions for raw cells, time labels and basic statistics. All of them run in the JVM."""
