"""Column expressions: casting, tag lists, metadata cleaning, text."""
