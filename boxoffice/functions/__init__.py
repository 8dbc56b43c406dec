"""Column expressions: parsing, padding and the event table's value rules."""
