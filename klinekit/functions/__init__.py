"""Column expressions: time parsing and formatting, text renderings."""
