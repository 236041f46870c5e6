"""Column expressions for byte layouts, row keys and time text."""
