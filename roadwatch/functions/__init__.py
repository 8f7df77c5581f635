"""Column expressions: line parsing and crossing speed."""
