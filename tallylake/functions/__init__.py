"""Column expressions: text and list answers, pay bands, CSV text, header names, casts and statistics."""
