"""Column expressions for parsing waiting-list data and computing rates. All run in the JVM."""
