"""Column expressions: time conversions and JSON payload codecs."""
