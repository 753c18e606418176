"""Column expressions: age from identity numbers, tokenising, JSON payloads."""
