"""Column expressions for shared business definitions. All of them run inside the JVM."""
