"""Column expressions: validity rules, keyword canonicalisation and CSV field parsing."""
