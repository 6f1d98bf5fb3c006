"""Column expressions: parsing, calendar, rounding, modes and series frames."""
