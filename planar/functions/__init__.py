"""Column expressions shared by the readers and operators (all JVM built-ins)."""
