"""Column expressions, names and window helpers shared by the operators."""
