"""Column expressions and SQL-callable rules shared by all layers."""
