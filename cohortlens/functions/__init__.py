"""Column expressions: percentages, score, pending lists, status rules."""
