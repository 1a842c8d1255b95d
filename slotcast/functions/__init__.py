"""Column expressions for parsing, time slots, distances and error metrics."""
