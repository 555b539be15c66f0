"""Column expressions. All run inside the JVM and are independent of the session time zone."""
