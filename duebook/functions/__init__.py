"""Column expressions: parsing, text standardisation, exact rounding and business rules."""
