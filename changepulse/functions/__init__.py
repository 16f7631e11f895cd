"""Column expressions: JSON field access, labels, tokens and wire encodings."""
