"""Column expressions: parsers and labels used by the table operators."""
