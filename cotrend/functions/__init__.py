"""Column expressions: dates, text, JSON, HTML and statistics."""
