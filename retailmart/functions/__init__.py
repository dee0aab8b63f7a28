"""Column expressions for timestamps, text, JSON and money. All of them run in the JVM."""
