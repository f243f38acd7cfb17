"""Column expressions shared by the marts."""
