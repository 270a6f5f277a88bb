"""Column expressions: time parsing, gaps, flags and text folding."""
