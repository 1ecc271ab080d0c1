"""Column expressions shared by batch and streaming jobs; all run inside the JVM."""
