"""Column expressions for paths, timestamps, content types and ids."""
