"""Column expressions: code sets, date and money arithmetic, business rules and measures."""
