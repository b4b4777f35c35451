"""Column expressions: time buckets, calendar parts, error terms and names."""
