"""Column expressions for timestamps, numbers, CSV and JSON parsing, and the lending policy."""
