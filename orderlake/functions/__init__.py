"""Column expressions for timestamps, numbers, JSON, partition paths and seeded random values."""
