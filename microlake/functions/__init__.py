"""Column expressions: code decoding, value recoding, number parsing and keyword matching."""
