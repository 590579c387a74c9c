"""Column expressions for id parsing, tokenization, scoring and citation XML."""
