"""Column expressions: calendar helpers and the cleaning of extracted text."""
