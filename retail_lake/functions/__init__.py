"""Column expressions that parse and normalize raw text. Nulls propagate, and malformed input never raises."""
