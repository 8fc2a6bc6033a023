"""Column expressions for money, timestamps, text, JSON payloads and the scoring rules."""
