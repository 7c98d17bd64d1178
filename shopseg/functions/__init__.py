"""Column expressions: parsers for export text, threshold labels and message codecs."""
