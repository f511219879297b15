"""Column expressions: period keys, labels and text forms, hashed draws, time zones."""
