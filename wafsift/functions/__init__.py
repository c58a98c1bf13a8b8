"""Column expressions over log fields. All of them run inside the JVM."""
