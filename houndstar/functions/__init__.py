"""Column expressions: Unicode-aware text cleaning, title case, range parsing, bands and UTC dates."""
