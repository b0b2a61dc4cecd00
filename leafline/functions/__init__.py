"""Column expressions for paths, text, numbers, timestamps and image headers."""
