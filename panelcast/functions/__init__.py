"""Column expressions and shared column lists."""
