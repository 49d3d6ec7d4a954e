"""Column expressions: record decoding, time conversion and output encoding."""
