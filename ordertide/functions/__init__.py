"""Column expressions for timestamps, amounts and JSON payloads. All of them run in the JVM."""
