"""Column expressions for monetary arithmetic, string parsing, timestamps and sketches."""
