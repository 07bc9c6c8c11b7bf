"""Column expressions and small aggregate helpers used by the operators."""
