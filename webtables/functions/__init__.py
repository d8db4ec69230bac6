"""Column expressions for the text rules, kept inside the JVM."""
