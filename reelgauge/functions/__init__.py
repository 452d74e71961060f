"""Column expressions for parsing messy values. All run in the JVM, without Python UDFs."""
