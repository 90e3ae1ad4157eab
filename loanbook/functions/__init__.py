"""Column helpers: exact decimals, text renderings, findings and numbering."""
