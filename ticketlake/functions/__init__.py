"""Column expressions for type coercion, JSON parsing, wall-clock time, text normalization and labels."""
