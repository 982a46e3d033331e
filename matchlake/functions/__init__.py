"""Column expressions that clean and parse single values. All of them run inside the JVM."""
