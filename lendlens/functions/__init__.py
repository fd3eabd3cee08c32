"""Column expressions shared by the rest of the library. All of them run inside the JVM."""
