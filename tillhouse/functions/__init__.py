"""Column expressions for the retail chain's string, date and money conventions."""
